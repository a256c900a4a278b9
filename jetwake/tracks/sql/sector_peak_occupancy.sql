WITH parts AS (
    SELECT row_id, sector_id, day_number, greatest(entry_time, day_number * 86400) AS begins,
           least(exit_time, day_number * 86400 + 86399) AS stops
    FROM (
        SELECT *, unnest(generate_series(floor(entry_time / 86400)::INT, floor(exit_time / 86400)::INT)) AS day_number
        FROM crossings
    )
),
-- The count can only rise when a flight enters.
entering AS (
    SELECT a.*, count(*) AS inside
    FROM parts a JOIN parts b
      ON b.sector_id = a.sector_id AND b.day_number = a.day_number AND a.begins BETWEEN b.begins AND b.stops
    GROUP BY ALL
)
SELECT sector_id, DATE '1970-01-01' + day_number::INT AS traffic_date, max(inside) AS peak_flights,
       make_timestamp(first(begins ORDER BY inside DESC, begins) * 1000000) AS peak_time,
       sum(stops - begins + 1)::BIGINT AS flight_s
FROM entering GROUP BY sector_id, day_number
