SELECT airport, count(*) AS arrivals, avg(minutes) AS mean_minutes, quantile_cont(minutes, 0.2) AS unimpeded_minutes,
       quantile_cont(minutes, 0.9) AS p90_minutes, mean_minutes - unimpeded_minutes AS additional_minutes
FROM terminal_passages GROUP BY airport HAVING count(*) >= 5
