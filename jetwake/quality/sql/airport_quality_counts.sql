SELECT 'origen' AS extremo, calidad_origen AS calidad, count(*) AS num_vuelos FROM flights GROUP BY calidad_origen
UNION ALL
SELECT 'destino', calidad_destino, count(*) FROM flights GROUP BY calidad_destino
