SELECT airport, min(hour_start) AS episode_start, count(*)::INT AS hours, capacity, max(demand) AS peak_demand,
       sum(demand - capacity) AS excess
FROM (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY airport ORDER BY hour_start)) AS episode
    FROM slots JOIN capacities USING (airport) WHERE demand > capacity
)
GROUP BY airport, episode, capacity
