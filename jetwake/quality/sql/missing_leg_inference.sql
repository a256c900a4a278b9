WITH steps AS (
    SELECT icao24, lag(destination) OVER in_order AS last_seen_at, origin AS next_seen_at,
           firstseen::BIGINT - lag(lastseen) OVER in_order AS gap,
           lag(origin) OVER in_order <> origin AND last_seen_at <> destination AS other_route
    FROM flights WINDOW in_order AS (PARTITION BY icao24 ORDER BY firstseen, lastseen)
    QUALIFY 'DESCONOCIDO' NOT IN (last_seen_at, origin) AND last_seen_at <> origin
),
places AS (
    SELECT airport_code, radians(latitude) AS lat, radians(longitude) AS lon
    FROM airports WHERE isfinite(latitude + longitude)
),
moves AS (
    SELECT steps.*,
           12742 * asin(least(1, sqrt(
               sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2
           ))) AS apart_km,
           apart_km > 30 AND NOT shared AND apart_km * 3600 <= 1500 * gap AS trip
    FROM (SELECT *, bool_or(gap < 0 AND other_route) OVER (PARTITION BY icao24) AS shared FROM steps) steps
    JOIN places a ON a.airport_code = last_seen_at JOIN places b ON b.airport_code = next_seen_at
    WHERE gap BETWEEN 1 AND 86400
)
SELECT last_seen_at, next_seen_at, apart_km, count(*) FILTER (trip) AS trips,
       count(*) FILTER (apart_km <= 30) AS neighbour_mixups,
       count(*) FILTER (apart_km > 30 AND shared) AS shared_address_moves,
       count(*) FILTER (apart_km > 30 AND NOT shared AND NOT trip) AS impossible_moves,
       count(DISTINCT icao24) FILTER (trip) AS aircraft, min(gap) FILTER (trip) AS shortest_gap_s
FROM moves GROUP BY ALL
