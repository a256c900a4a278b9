WITH samples AS (
    SELECT * FROM entries WHERE time IS NOT NULL AND altitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id, time ORDER BY place) = 1
),
legs AS (
    SELECT row_id, time, lead(time) OVER in_order - time::BIGINT AS length_s,
           (lead(altitude) OVER in_order - altitude) / length_s AS rate,
           CASE WHEN onground AND lead(onground) OVER in_order THEN 'ground'
                WHEN rate > 1.5 THEN 'climb' WHEN rate < -1.5 THEN 'descent' ELSE 'level' END AS phase
    FROM samples WINDOW in_order AS (PARTITION BY row_id ORDER BY time) QUALIFY length_s IS NOT NULL
),
runs AS (SELECT * FROM legs QUALIFY phase IS DISTINCT FROM lag(phase) OVER (PARTITION BY row_id ORDER BY time)),
levelled AS (
    SELECT row_id, time FROM runs WINDOW in_order AS (PARTITION BY row_id ORDER BY time)
    QUALIFY phase = 'level' AND lag(phase) OVER in_order = 'descent' AND lead(phase) OVER in_order = 'descent'
)
SELECT row_id, sum(if(phase = 'ground', length_s, 0))::BIGINT AS ground_s,
       sum(if(phase = 'climb', length_s, 0))::BIGINT AS climb_s,
       sum(if(phase = 'level', length_s, 0))::BIGINT AS level_s,
       sum(if(phase = 'descent', length_s, 0))::BIGINT AS descent_s, count(levelled.time)::INT AS level_offs
FROM legs LEFT JOIN levelled USING (row_id, time) GROUP BY row_id
