WITH hourly AS (
    SELECT airport, date_trunc('hour', moment) AS hour_start, count(*) FILTER (NOT departs) AS arrivals,
           count(*) FILTER (departs) AS departures
    FROM known_ends GROUP BY airport, hour_start
    QUALIFY count(*) OVER (PARTITION BY airport) >= 10
)
SELECT airport, arrivals, departures, count(*) AS hours, min(hour_start) AS first_reached
FROM hourly a ANTI JOIN hourly b
  ON b.airport = a.airport AND b.arrivals >= a.arrivals AND b.departures >= a.departures
 AND b.arrivals + b.departures > a.arrivals + a.departures
GROUP BY ALL
