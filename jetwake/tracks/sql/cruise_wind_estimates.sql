WITH legs AS (
    SELECT row_id, floor(latitude / 5)::INT * 5 AS south, floor(longitude / 5)::INT * 5 AS west,
           next_time - time AS length_s, radians(latitude) AS here, radians(next_latitude) AS there,
           radians(next_longitude - longitude) AS span,
           12742 * asin(least(1, sqrt(sin((there - here) / 2) ^ 2 + cos(here) * cos(there) * sin(span / 2) ^ 2))) AS km,
           atan2(sin(span) * cos(there), cos(here) * sin(there) - sin(here) * cos(there) * cos(span)) AS course
    FROM points WHERE altitude >= 9000 AND next_altitude >= 9000
),
observations AS (
    SELECT south, west, 3600 * sum(km) / sum(length_s) AS speed, weighted_avg(sin(course), length_s) AS east,
           weighted_avg(cos(course), length_s) AS north
    FROM legs WHERE km > 0 AND 3600 * km <= 1500 * length_s GROUP BY row_id, south, west
),
-- Each slope of a fit on two variables is the slope on what the other variable leaves unexplained.
unexplained AS (
    SELECT *, east - north * regr_slope(east, north) OVER cell AS only_east,
           north - east * regr_slope(north, east) OVER cell AS only_north
    FROM observations WINDOW cell AS (PARTITION BY south, west)
    QUALIFY count(*) OVER cell >= 10
        AND var_pop(east) OVER cell * var_pop(north) OVER cell - covar_pop(east, north) OVER cell ^ 2 >= 0.02
)
SELECT south, west, count(*) AS flights, regr_slope(speed, only_east) AS eastward_kmh,
       regr_slope(speed, only_north) AS northward_kmh,
       avg(speed) - eastward_kmh * avg(east) - northward_kmh * avg(north) AS airspeed_kmh
FROM unexplained GROUP BY south, west
