SELECT airport AS codigo_icao,
       avg(entry.latitude) FILTER (isfinite(entry.latitude)) AS latitud_aprox,
       avg(entry.longitude) FILTER (isfinite(entry.longitude)) AS longitud_aprox,
       count(*) AS num_vuelos_observados
FROM ends GROUP BY airport
