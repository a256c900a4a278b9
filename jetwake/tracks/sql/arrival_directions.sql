SELECT airport, ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][1 + floor((bearing + 382.5) / 45)::INT % 8] AS direction,
       count(*) AS arrivals, avg(minutes) AS mean_minutes,
       arrivals / sum(arrivals) OVER (PARTITION BY airport) AS share
FROM terminal_passages GROUP BY airport, direction
