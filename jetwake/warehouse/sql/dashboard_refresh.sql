WITH panel_rows(panel, amount) AS (
    SELECT 'warehouse_totals', count(*)::DOUBLE FROM flights
    UNION ALL (SELECT 'top_airports', count(*) FROM known_ends GROUP BY airport ORDER BY 2 DESC LIMIT 25)
    UNION ALL (SELECT 'top_routes', count(*) FROM routed GROUP BY origin, destination ORDER BY 2 DESC LIMIT 25)
    UNION ALL SELECT 'hourly_demand', count(*) FROM flights GROUP BY hour(departure)
    UNION ALL (
        SELECT 'airport_hour_peaks', sum(demand) FROM slots GROUP BY airport, hour(hour_start) ORDER BY 2 DESC LIMIT 25
    )
    UNION ALL SELECT 'weekday_demand', count(*) FROM flights GROUP BY isodow(departure)
    UNION ALL SELECT 'saturated_slots', demand FROM most_saturated WHERE demand > capacity
    UNION ALL SELECT 'delay_class_counts', count(*) FROM scored GROUP BY regularity
    UNION ALL (
        SELECT 'top_delays', seconds / 60 FROM scored ORDER BY abs(delay) DESC, icao24, firstseen, lastseen LIMIT 50
    )
)
SELECT panel, count(amount) AS row_count, coalesce(sum(amount), 0) AS total
FROM unnest(['warehouse_totals', 'top_airports', 'top_routes', 'hourly_demand', 'airport_hour_peaks',
             'weekday_demand', 'saturated_slots', 'delay_class_counts', 'top_delays']) AS panels(panel)
LEFT JOIN panel_rows USING (panel)
GROUP BY panel
