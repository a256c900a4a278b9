SELECT airport, date_trunc('hour', moment) AS hour_start, count(*) FILTER (departs) AS departures,
       count(*) FILTER (NOT departs) AS arrivals,
       sum(arrivals - departures) OVER (PARTITION BY airport ORDER BY hour_start)::BIGINT AS running_balance
FROM known_ends GROUP BY airport, hour_start
