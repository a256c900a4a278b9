SELECT origin AS origen, destination AS destino, count(*) AS num_vuelos,
       ((sum(seconds) + 3 * count(*)) // (6 * count(*))) / 10 AS duracion_promedio_min,
       floor(avg(distancia_recorrida_km) * 10 + 0.5) / 10 AS distancia_promedio_km
FROM measured SEMI JOIN routed USING (row_id) GROUP BY origin, destination
ORDER BY count(*) DESC, origin, destination LIMIT 25
