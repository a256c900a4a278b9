SELECT floor(latitude)::INT AS from_lat, floor(longitude)::INT AS from_lon, floor(next_latitude)::INT AS to_lat,
       floor(next_longitude)::INT AS to_lon, count(*) AS moves, sum(moves) OVER ()::BIGINT AS total_moves
FROM points WHERE from_lat <> to_lat OR from_lon <> to_lon
GROUP BY from_lat, from_lon, to_lat, to_lon
QUALIFY moves * 1000 >= total_moves
