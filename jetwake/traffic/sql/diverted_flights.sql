WITH flown AS (SELECT * REPLACE (trim(callsign, ' ') AS callsign) FROM routed WHERE trim(callsign, ' ') <> ''),
habits AS (
    SELECT callsign, origin, destination AS usual_destination
    FROM flown GROUP BY callsign, origin, destination
    QUALIFY count(*) >= 3 AND 4 * count(*) >= 3 * sum(count(*)) OVER (PARTITION BY callsign, origin)
),
located AS (FROM airports WHERE isfinite(latitude + longitude))
SELECT row_id, callsign, origin, departure, usual_destination, destination,
       12742 * asin(sqrt(sin(radians(b.latitude - a.latitude) / 2) ^ 2 + cos(radians(a.latitude))
           * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2)) AS apart_km,
       CASE WHEN destination = origin THEN 'returned' WHEN apart_km <= 30 THEN 'nearby' ELSE 'diverted' END AS kind
FROM flown JOIN habits USING (callsign, origin)
LEFT JOIN located a ON a.airport_code = destination
LEFT JOIN located b ON b.airport_code = usual_destination
WHERE destination <> usual_destination
