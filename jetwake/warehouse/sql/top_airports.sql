SELECT airport AS codigo_icao, count(*) FILTER (departs) AS salidas, count(*) FILTER (NOT departs) AS llegadas,
       count(*) AS total_operaciones
FROM known_ends GROUP BY airport
ORDER BY count(*) DESC, airport LIMIT 25
