SELECT airport, demand > capacity AS saturated, count(*) AS flights, avg(delay) AS mean_delay_minutes,
       count(*) FILTER (excess > 900 * n) AS late_flights
FROM scored JOIN slots ON airport = origin AND hour_start = date_trunc('hour', departure)
JOIN capacities USING (airport)
GROUP BY ALL
