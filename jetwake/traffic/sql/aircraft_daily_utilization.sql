WITH parts AS (
    SELECT icao24, day_number, greatest(firstseen, day_number * 86400) AS begins,
           least(lastseen, day_number * 86400 + 86400) AS stops
    FROM (SELECT *, unnest(range(floor(firstseen / 86400)::BIGINT, ceil(lastseen / 86400)::BIGINT)) AS day_number
          FROM flights)
),
-- A stretch begins at a second whose predecessor no flight occupies.
stretch_starts AS (
    SELECT DISTINCT icao24, day_number, begins FROM parts a
    ANTI JOIN parts b ON b.icao24 = a.icao24 AND b.day_number = a.day_number
                     AND b.begins < a.begins AND b.stops >= a.begins
),
stretches AS (
    SELECT p.icao24, p.day_number, count(*) AS members, max(stops) - s.begins AS length_s
    FROM parts p ASOF JOIN stretch_starts s
      ON s.icao24 = p.icao24 AND s.day_number = p.day_number AND p.begins >= s.begins
    GROUP BY p.icao24, p.day_number, s.begins
)
SELECT icao24, DATE '1970-01-01' + day_number::INT AS flight_date, sum(members)::BIGINT AS flights,
       sum(length_s)::BIGINT AS active_s, max(length_s) AS longest_stretch_s
FROM stretches GROUP BY icao24, day_number
