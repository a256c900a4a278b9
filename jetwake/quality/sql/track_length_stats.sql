SELECT count(*) AS filas, avg(n) AS media, stddev_samp(n) AS desviacion, min(n) AS minimo,
       quantile_cont(n, 0.25) AS p25, quantile_cont(n, 0.5) AS p50, quantile_cont(n, 0.75) AS p75,
       quantile_cont(n, 0.99) AS p99, max(n) AS maximo
FROM (SELECT coalesce(len(track), 0)::INT AS n FROM raw_flights)
