WITH legs AS (
    SELECT row_id, next_time - time AS length_s,
           12742 * asin(least(1, sqrt(sin(radians(next_latitude - latitude) / 2) ^ 2 + cos(radians(latitude))
               * cos(radians(next_latitude)) * sin(radians(next_longitude - longitude) / 2) ^ 2))) AS km,
           km / length_s * 3600 > 1500 AS jump
    FROM points
),
steps_back AS (
    SELECT a.row_id, count(*) AS steps
    FROM entries a JOIN entries b ON b.row_id = a.row_id AND b.place = a.place + 1 AND b.time < a.time GROUP BY a.row_id
)
SELECT row_id, track_length AS entries, count(legs.row_id)::INT AS usable_points,
       coalesce(steps, 0)::INT AS backward_steps, (count(*) FILTER (length_s > 600))::INT AS gaps,
       (count(*) FILTER (jump))::INT AS jumps, coalesce(sum(km) FILTER (NOT jump), 0) AS plausible_km
FROM flights LEFT JOIN steps_back USING (row_id) LEFT JOIN legs USING (row_id)
GROUP BY row_id, track_length, steps
