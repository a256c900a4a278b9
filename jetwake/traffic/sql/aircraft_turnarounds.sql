SELECT airport, count(*) AS turnarounds, count(*) FILTER (ground <= 45) AS quick_turnarounds,
       quantile_cont(ground, 0.5) AS median_minutes, quantile_cont(ground, 0.9) AS p90_minutes
FROM (
    SELECT origin AS airport, (firstseen::BIGINT - lag(lastseen) OVER in_order) / 60 AS ground
    FROM flights WINDOW in_order AS (PARTITION BY icao24 ORDER BY firstseen, lastseen)
    QUALIFY origin <> 'DESCONOCIDO' AND origin = lag(destination) OVER in_order AND ground > 0
)
GROUP BY airport
