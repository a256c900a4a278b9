WITH usable AS (
    SELECT *, place = min(place) OVER flight AS opens, place = max(place) OVER flight AS closes
    FROM entries WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND altitude IS NOT NULL
    WINDOW flight AS (PARTITION BY row_id)
    QUALIFY opens OR closes
),
unknown_ends AS (SELECT row_id, departs FROM ends WHERE airport = 'DESCONOCIDO'),
nearest AS (
    SELECT e.row_id, departs, airport_code,
           12742 * asin(least(1, sqrt(abs(sin(radians(a.latitude - u.latitude) / 2) ^ 2 + cos(radians(u.latitude))
               * cos(radians(a.latitude)) * sin(radians(a.longitude - u.longitude) / 2) ^ 2)))) AS distance_km
    FROM unknown_ends e
    JOIN usable u ON u.row_id = e.row_id AND if(departs, opens, closes)
    JOIN (FROM airports WHERE isfinite(latitude + longitude)) a ON u.altitude <= coalesce(elevation_m, 0) + 1000::BIGINT
    WHERE distance_km <= 10
    QUALIFY row_number() OVER (PARTITION BY e.row_id, departs ORDER BY distance_km, airport_code) = 1
)
SELECT row_id, if(departs, 'origin', 'destination') AS flight_end, airport_code, distance_km
FROM unknown_ends LEFT JOIN nearest USING (row_id, departs)
