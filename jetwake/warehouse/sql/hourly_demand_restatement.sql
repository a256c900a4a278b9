WITH restated AS (
    SELECT origin AS airport, date_trunc('hour', departure) AS hour_start, count(*) AS demand
    FROM (FROM corrections UNION ALL FROM flights ANTI JOIN corrections USING (icao24, firstseen, lastseen))
    WHERE origin <> 'DESCONOCIDO' GROUP BY ALL
)
SELECT airport, hour_start, coalesce(slots.demand, 0) AS demand_before, coalesce(restated.demand, 0) AS demand_after,
       demand_after - demand_before AS difference
FROM slots FULL JOIN restated USING (airport, hour_start)
WHERE difference <> 0
