WITH counted AS (
    SELECT count(*) FILTER (icao24 IS NULL) AS null_icao24,
           count(*) FILTER (firstseen IS NULL) AS null_firstseen,
           count(*) FILTER (lastseen IS NULL) AS null_lastseen,
           count(*) FILTER (lastseen <= firstseen) AS bad_duration,
           count(firstseen || ' ' || lastseen || ' ' || icao24)
               - count(DISTINCT firstseen || ' ' || lastseen || ' ' || icao24) AS repeated_key,
           count(f.row_id) AS already_loaded,
           count(*) FILTER (
               firstseen IS NOT NULL AND floor(firstseen / 86400) NOT IN (SELECT floor(firstseen / 86400) FROM flights)
           ) AS missing_date,
           count(*) FILTER (coalesce(n.estdepartureairport, 'DESCONOCIDO') NOT IN (SELECT airport FROM ends))
               AS missing_origin,
           count(*) FILTER (coalesce(n.estarrivalairport, 'DESCONOCIDO') NOT IN (SELECT airport FROM ends))
               AS missing_destination
    FROM new_flights n LEFT JOIN flights f USING (icao24, firstseen, lastseen)
)
SELECT *, violations = 0 AS passed FROM counted UNPIVOT (violations FOR check_name IN (COLUMNS(*)))
