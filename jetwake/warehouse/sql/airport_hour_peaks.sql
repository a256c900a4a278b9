SELECT airport AS aeropuerto, hour(moment)::INT AS hora_del_dia, count(*) AS num_despegues
FROM known_ends WHERE departs GROUP BY ALL
ORDER BY count(*) DESC, aeropuerto, hora_del_dia LIMIT 25
