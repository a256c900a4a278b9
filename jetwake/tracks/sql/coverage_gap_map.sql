SELECT floor(latitude)::INT AS lat_cell, floor(longitude)::INT AS lon_cell, count(DISTINCT row_id) AS flights,
       count(DISTINCT row_id) FILTER (next_time - time > 600) AS flights_lost,
       avg((next_time - time > 600)::INT) AS gap_share,
       (sum(next_time - time) FILTER (next_time - time > 600))::BIGINT AS unheard_s
FROM points WHERE next_time IS NOT NULL AND onground IS NOT TRUE
GROUP BY lat_cell, lon_cell HAVING flights_lost > 0
