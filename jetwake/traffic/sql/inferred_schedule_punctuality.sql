WITH flown AS (
    SELECT trim(callsign, ' ') AS callsign, origin, destination, departure::DATE AS flight_date,
           epoch(departure::TIME) AS of_day, hour(departure) * 60 + minute(departure) AS minute
    FROM routed WHERE trim(callsign, ' ') <> ''
),
candidates AS (
    SELECT callsign, origin, destination, centre, count(DISTINCT flight_date) AS days,
           count(*) FILTER (abs(apart) <= 15) AS near, avg(apart) FILTER (abs(apart) <= 15) AS shift
    FROM (
        SELECT *, (minute - centre + 2160) % 1440 - 720 AS apart
        FROM flown JOIN (SELECT DISTINCT callsign, origin, destination, minute AS centre FROM flown)
            USING (callsign, origin, destination)
    )
    GROUP BY ALL HAVING days >= 4
),
timetable AS (
    SELECT callsign, origin, destination, days, (floor(centre + shift + 0.5)::INT + 1440) % 1440 AS departure_minute
    FROM candidates
    QUALIFY row_number() OVER (PARTITION BY callsign, origin, destination ORDER BY near DESC, centre) = 1
)
SELECT callsign, origin, destination, days, departure_minute, count(*) AS flights,
       count(*) FILTER (abs(late_s) <= 900) AS on_time_flights, count(*) FILTER (late_s > 900) AS late_flights,
       max(late_s) / 60 AS worst_delay_minutes
FROM (
    SELECT *, (of_day - 60 * departure_minute + 129600) % 86400 - 43200 AS late_s
    FROM flown JOIN timetable USING (callsign, origin, destination)
)
GROUP BY ALL HAVING 2 * on_time_flights >= count(*)
