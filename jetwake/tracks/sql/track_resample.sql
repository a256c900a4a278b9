WITH between_points AS (
    SELECT *, (epoch_s - time) / (next_time - time) AS along, next_longitude - longitude AS change
    FROM (
        SELECT *, unnest(range(floor(time / 300)::BIGINT * 300 + 300, next_time, 300)) AS epoch_s
        FROM points WHERE next_time - time <= 900
    )
),
samples AS (
    SELECT row_id, time::BIGINT AS epoch_s, latitude, longitude, altitude FROM points WHERE time % 300 = 0
    UNION ALL
    SELECT row_id, epoch_s, latitude + (next_latitude - latitude) * along,
           longitude + (change + CASE WHEN change > 180 THEN -360 WHEN change < -180 THEN 360 ELSE 0 END) * along,
           altitude + (next_altitude - altitude) * along
    FROM between_points
)
SELECT * REPLACE (longitude - 360 * floor((longitude + 180) / 360) AS longitude) FROM samples
