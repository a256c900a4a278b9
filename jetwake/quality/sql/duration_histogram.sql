WITH clipped AS (SELECT least(seconds / 60, quantile_cont(seconds / 60, 0.99) OVER ()) AS amount FROM flights),
bounds AS (
    SELECT if(min(amount) = max(amount), min(amount) - 0.5, min(amount)) AS low,
           if(min(amount) = max(amount), 1, max(amount) - min(amount)) AS span
    FROM clipped HAVING count(*) > 0
),
counted AS (
    SELECT least(floor((amount - (SELECT low FROM bounds)) * 50 / (SELECT span FROM bounds)), 49) AS bin, count(*) AS n
    FROM clipped GROUP BY ALL
)
SELECT bin, low + span * bin / 50 AS lo, low + span * (bin + 1) / 50 AS hi, coalesce(n, 0) AS num_vuelos
FROM (SELECT *, unnest(range(50))::INT AS bin FROM bounds) LEFT JOIN counted USING (bin)
