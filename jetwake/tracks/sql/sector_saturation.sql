WITH hourly AS (
    SELECT sector_id, date_trunc('hour', make_timestamp(time * 1000000::BIGINT)) AS hour_start,
           count(DISTINCT row_id) AS demand
    FROM entries_in_sectors WHERE time IS NOT NULL GROUP BY ALL
)
SELECT *, if(count(*) OVER sector >= 10, round(quantile_cont(demand, 0.9) OVER sector * 10) / 10, NULL) AS capacity,
       demand / capacity AS saturation, demand > capacity AS saturated
FROM hourly WINDOW sector AS (PARTITION BY sector_id)
