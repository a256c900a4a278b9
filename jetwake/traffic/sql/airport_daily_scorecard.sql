WITH daily AS (
    SELECT airport, moment::DATE AS traffic_date, count(*) FILTER (departs) AS departures,
           count(*) FILTER (NOT departs) AS arrivals, count(DISTINCT icao24) AS aircraft, count(*) AS movements
    FROM known_ends GROUP BY ALL
),
peaks AS (
    SELECT airport, moment::DATE AS traffic_date, hour(moment)::INT AS peak_hour, count(*) AS peak_movements
    FROM known_ends GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY airport, traffic_date ORDER BY peak_movements DESC, peak_hour) = 1
)
SELECT airport, traffic_date, departures, arrivals, aircraft, peak_hour, peak_movements,
       movements - coalesce((
           SELECT movements FROM daily e WHERE e.airport = d.airport AND e.traffic_date = d.traffic_date - 7
       ), 0) AS week_change,
       (SELECT sum(movements) FROM daily e
        WHERE e.airport = d.airport AND e.traffic_date BETWEEN d.traffic_date - 6 AND d.traffic_date) / 7 AS mean_7d
FROM daily d JOIN peaks USING (airport, traffic_date)
