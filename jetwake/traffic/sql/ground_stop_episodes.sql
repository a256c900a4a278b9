WITH extent AS (SELECT count(DISTINCT hour_start::DATE) AS days, max(hour_start) + INTERVAL 1 HOUR AS over FROM slots),
silences AS (
    SELECT airport, hour_start + INTERVAL 1 HOUR AS since, lead(hour_start) OVER in_order AS resumed,
           lead(demand) OVER in_order AS rebound
    FROM slots WINDOW in_order AS (PARTITION BY airport ORDER BY hour_start)
),
silent_hours AS (
    SELECT *, unnest(range(since, coalesce(resumed, extent.over), INTERVAL 1 HOUR)) AS silent FROM silences, extent
)
SELECT s.airport, min(silent) AS stop_start, (date_diff('hour', min(silent), max(silent)) + 1)::INT AS hours,
       sum(usual)::BIGINT AS missed_departures, rebound, resumed IS NULL AS ongoing
FROM silent_hours s
JOIN (
    SELECT airport, hour(hour_start) AS of_day, demand AS usual FROM slots, extent
    QUALIFY row_number() OVER (PARTITION BY airport, of_day ORDER BY demand DESC) = days // 2 + 1
) u ON u.airport = s.airport AND of_day = hour(silent)
WHERE silent::DATE IN (SELECT hour_start::DATE FROM slots)
GROUP BY s.airport, since, resumed, rebound HAVING missed_departures >= greatest(7, hours)
