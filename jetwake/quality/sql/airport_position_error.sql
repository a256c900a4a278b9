WITH observed AS (
    SELECT airport, entry.latitude AS lat, entry.longitude AS lon
    FROM ends WHERE abs(entry.latitude) <= 90 AND abs(entry.longitude) <= 180
),
positions AS (
    SELECT *, 'end' AS kind FROM observed
    UNION ALL SELECT airport, avg(lat), avg(lon), 'mean' FROM observed GROUP BY airport
    UNION ALL SELECT airport, median(lat), median(lon), 'median' FROM observed GROUP BY airport
),
errors AS (
    SELECT airport_code, kind, 12742 * asin(least(1, sqrt(abs(sin(radians(lat - latitude) / 2) ^ 2
               + cos(radians(latitude)) * cos(radians(lat)) * sin(radians(lon - longitude) / 2) ^ 2)))) AS km
    FROM positions JOIN airports ON airport_code = airport WHERE isfinite(latitude + longitude)
)
SELECT airport_code, count(*) FILTER (kind = 'end') AS ends, max(km) FILTER (kind = 'mean') AS mean_error_km,
       max(km) FILTER (kind = 'median') AS median_error_km, count(*) FILTER (kind = 'end' AND km > 15) AS far_ends
FROM errors GROUP BY airport_code
