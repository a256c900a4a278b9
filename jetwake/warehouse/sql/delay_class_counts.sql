SELECT regularity AS clasificacion, count(*) AS num_vuelos FROM scored GROUP BY regularity
