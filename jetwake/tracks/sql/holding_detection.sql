WITH samples AS (
    SELECT row_id, time, heading::DOUBLE AS heading
    FROM entries WHERE time IS NOT NULL AND heading BETWEEN 0 AND 360 AND onground IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY row_id, time ORDER BY place) = 1
),
turns AS (
    SELECT *, (heading - lag(heading, 1, heading) OVER (PARTITION BY row_id ORDER BY time) + 540) % 360 - 180 AS turn
    FROM samples
),
turning AS (SELECT *, sum(turn) OVER (PARTITION BY row_id ORDER BY time) AS turned FROM turns)
SELECT a.row_id, destination, count(DISTINCT a.time)::INT AS closing_samples, min(a.time) AS first_closed,
       max(a.time) AS last_closed
FROM turning a JOIN turning b ON b.row_id = a.row_id AND b.time < a.time AND b.time >= a.time - 420::BIGINT
JOIN flights f ON f.row_id = a.row_id
WHERE abs(a.turned - b.turned) >= 330
GROUP BY a.row_id, destination
