WITH samples AS (
    SELECT * FROM entries WHERE time IS NOT NULL AND altitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id, time ORDER BY place) = 1
),
legs AS (
    SELECT row_id, time, lead(time) OVER in_order - time::BIGINT AS step_s,
           (lead(altitude) OVER in_order - altitude) / step_s AS rate,
           CASE WHEN onground AND lead(onground) OVER in_order THEN 'G'
                WHEN rate > 1.5 THEN 'C' WHEN rate < -1.5 THEN 'D' ELSE 'L' END AS phase
    FROM samples WINDOW in_order AS (PARTITION BY row_id ORDER BY time)
),
well_observed AS (
    SELECT row_id
    FROM legs JOIN (SELECT row_id, min(time) AS top, max(time) AS bottom FROM legs WHERE rate < -1.5 GROUP BY row_id)
        USING (row_id)
    WHERE time BETWEEN top AND bottom GROUP BY row_id HAVING count(*) >= 5 AND max(step_s) <= 120
),
-- Each flight's phases spell a word. Doubling every D lets neighbouring level-offs share a descent.
words AS (SELECT row_id, replace(string_agg(phase, '' ORDER BY time), 'D', 'DD') AS word FROM legs GROUP BY row_id)
SELECT destination AS airport, count(*) AS arrivals, avg((NOT regexp_matches(word, 'DL+D'))::INT) AS continuous_share,
       avg(len(regexp_extract_all(word, 'DL+D'))) AS mean_level_offs
FROM words JOIN well_observed USING (row_id) JOIN flights USING (row_id)
WHERE word LIKE '%D%' AND destination <> 'DESCONOCIDO'
GROUP BY destination
