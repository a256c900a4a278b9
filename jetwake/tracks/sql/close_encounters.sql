WITH aloft AS (
    SELECT *, floor(time / 30)::BIGINT AS half_minute
    FROM entries WHERE time IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND altitude >= 3000
)
SELECT a.row_id, a.icao24, count(DISTINCT a.time)::INT AS exposed_times, min(a.time) AS first_time,
       max(a.time) AS last_time
FROM (SELECT *, half_minute + unnest([-1, 0, 1]) AS nearby FROM aloft) a JOIN aloft b ON b.half_minute = a.nearby
WHERE a.icao24 <> b.icao24 AND abs(a.time::BIGINT - b.time) <= 30 AND abs(a.altitude - b.altitude) < 300
  AND 12742 * asin(least(1, sqrt(sin(radians(b.latitude - a.latitude) / 2) ^ 2 + cos(radians(a.latitude))
          * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) < 9.26
GROUP BY a.row_id, a.icao24
