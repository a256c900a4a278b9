WITH zones AS MATERIALIZED (
    SELECT airport_code AS airport, time_zone FROM airports WHERE time_zone IN (SELECT name FROM pg_timezone_names())
)
SELECT airport, hour(wall_clock)::INT AS local_hour, isodow(wall_clock) > 5 AS weekend, count(*) AS departures,
       departures / sum(departures) OVER (PARTITION BY airport) AS share
FROM (
    SELECT airport, timezone(time_zone, to_timestamp(firstseen)) AS wall_clock
    FROM flights JOIN zones ON airport = estdepartureairport
)
GROUP BY airport, local_hour, weekend
