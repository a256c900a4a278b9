WITH linked AS (
    SELECT *, firstseen::BIGINT - lag(lastseen) OVER in_order AS gap,
           coalesce(origin = 'DESCONOCIDO' AND lag(destination) OVER in_order = 'DESCONOCIDO' AND gap BETWEEN 0 AND 2400
                    AND trim(callsign, ' ') <> '' AND trim(callsign, ' ') = lag(trim(callsign, ' ')) OVER in_order,
                    false) AS continues
    FROM flights WINDOW in_order AS (PARTITION BY icao24 ORDER BY firstseen, lastseen)
)
SELECT arg_min(row_id, firstseen) AS first_row_id, icao24, min(firstseen) AS firstseen, max(lastseen) AS lastseen,
       arg_min(origin, firstseen) AS origin, arg_max(destination, firstseen) AS destination, count(*) AS pieces,
       (sum(gap) FILTER (continues))::BIGINT AS gap_s
FROM (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY icao24 ORDER BY firstseen, lastseen) AS run FROM linked
)
GROUP BY icao24, run HAVING count(*) > 1
