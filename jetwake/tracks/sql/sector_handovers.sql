WITH whereabouts AS (
    SELECT row_id, time, radians(latitude) AS lat, radians(longitude) AS lon,
           coalesce(list(sector_id) FILTER (sector_id IS NOT NULL), []) AS now_in
    FROM points LEFT JOIN entries_in_sectors USING (row_id, place, time)
    WHERE altitude IS NOT NULL GROUP BY ALL
),
steps AS (
    SELECT *, lag(now_in) OVER in_order AS was_in, time::BIGINT - lag(time) OVER in_order AS step_s,
           12742 * asin(least(1, sqrt(
               sin((lat - lag(lat) OVER in_order) / 2) ^ 2
               + cos(lat) * cos(lag(lat) OVER in_order) * sin((lon - lag(lon) OVER in_order) / 2) ^ 2
           ))) AS step_km
    FROM whereabouts WINDOW in_order AS (PARTITION BY row_id ORDER BY time)
    QUALIFY step_s <= 600 AND step_km * 3600 <= 1500 * step_s
),
hourly AS (
    SELECT from_sector_id, to_sector_id, floor(time / 3600), count(*) AS in_hour
    FROM (SELECT *, unnest(now_in) AS to_sector_id FROM (SELECT *, unnest(was_in) AS from_sector_id FROM steps))
    WHERE NOT list_contains(now_in, from_sector_id) AND NOT list_contains(was_in, to_sector_id)
    GROUP BY ALL
)
SELECT from_sector_id, to_sector_id, sum(in_hour)::BIGINT AS handovers, max(in_hour) AS peak_hour_handovers
FROM hourly GROUP BY ALL
