WITH RECURSIVE low_ends AS MATERIALIZED (
    SELECT entry.latitude AS lat, entry.longitude AS lon
    FROM ends
    WHERE airport = 'DESCONOCIDO' AND abs(entry.latitude) <= 90 AND abs(entry.longitude) <= 180
      AND isfinite(entry.altitude) AND entry.altitude < 1000
),
located AS MATERIALIZED (FROM airports WHERE isfinite(latitude + longitude)),
cells AS (
    SELECT floor(lat * 16)::INT AS y, floor(lon * 16)::INT AS x, count(*) AS n, sum(lat) AS lats, sum(lon) AS lons
    FROM low_ends ANTI JOIN located
      ON 12742 * asin(least(1, sqrt(abs(sin(radians(lat - latitude) / 2) ^ 2
             + cos(radians(latitude)) * cos(radians(lat)) * sin(radians(lon - longitude) / 2) ^ 2)))) <= 10
    GROUP BY ALL
),
reachable(y, x, to_y, to_x) AS (
    SELECT y, x, y, x FROM cells
    UNION
    SELECT r.y, r.x, c.y, c.x FROM reachable r JOIN cells c ON abs(c.y - to_y) <= 1 AND abs(c.x - to_x) <= 1
)
SELECT smallest[1] AS lat_cell, smallest[2] AS lon_cell, count(*) AS cells, sum(n)::BIGINT AS ends,
       sum(lats) / sum(n) AS latitude, sum(lons) / sum(n) AS longitude
FROM cells JOIN (SELECT y, x, min([to_y, to_x]) AS smallest FROM reachable GROUP BY y, x) USING (y, x)
GROUP BY smallest
