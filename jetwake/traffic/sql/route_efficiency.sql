SELECT origin, destination, count(*) AS flights, sum(distancia_directa_km) AS direct_km,
       sum(distancia_recorrida_km) AS travelled_km,
       quantile_cont(distancia_recorrida_km / distancia_directa_km, 0.5) AS median_ratio,
       quantile_cont(distancia_recorrida_km / distancia_directa_km, 0.9) AS p90_ratio
FROM measured SEMI JOIN routed USING (row_id)
WHERE origin <> destination AND all_on_globe AND distancia_directa_km >= 50
GROUP BY origin, destination HAVING count(*) >= 5
