SELECT hour(departure)::INT AS hora_del_dia, count(*) AS num_despegues FROM flights GROUP BY ALL
