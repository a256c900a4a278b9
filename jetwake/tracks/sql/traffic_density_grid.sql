SELECT floor(latitude)::INT AS lat_cell, floor(longitude)::INT AS lon_cell, floor(altitude / 3000)::INT AS band,
       count(*) AS points, count(DISTINCT row_id) AS flights,
       sum(if(next_time - time <= 600, next_time - time, 0))::BIGINT AS flight_s
FROM points WHERE altitude >= 0 AND altitude < 21000 AND onground IS NOT TRUE
GROUP BY ALL
