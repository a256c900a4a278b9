SELECT airport AS codigo_icao,
       avg(entry.latitude) FILTER (isfinite(entry.latitude)) AS latitud_aprox,
       avg(entry.longitude) FILTER (isfinite(entry.longitude)) AS longitud_aprox,
       count(*) AS num_vuelos_observados, count(*) FILTER (delivery = 2) AS added_ends
FROM (
    SELECT delivery, unnest([origin, destination]) AS airport, unnest([track[1], track[-1]]) AS entry
    FROM (FROM flights UNION ALL FROM added_flights)
)
GROUP BY airport
