SELECT airport, count(*) AS pairs, count(*) FILTER (inbound > 5) AS late_inbound,
       count(*) FILTER (inbound > 5 AND delay > 5) AS late_both,
       if(pairs >= 5 AND count(DISTINCT inbound) > 1 AND count(DISTINCT delay) > 1, corr(inbound, delay), NULL)
           AS correlation
FROM (
    SELECT origin AS airport, delay, lag(delay) OVER in_order AS inbound
    FROM scored_copies WHERE delivery = 1 WINDOW in_order AS (PARTITION BY icao24 ORDER BY firstseen, lastseen)
    QUALIFY inbound + delay IS NOT NULL AND origin = lag(destination) OVER in_order
        AND firstseen::BIGINT - lag(lastseen) OVER in_order BETWEEN 1 AND 21600
)
GROUP BY airport
