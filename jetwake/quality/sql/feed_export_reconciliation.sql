WITH matches AS (
    SELECT r.icao24, report_id, seen, row_id, count(row_id) OVER (PARTITION BY report_id) AS matched
    FROM reports r LEFT JOIN flights f ON f.icao24 = r.icao24 AND seen BETWEEN firstseen AND lastseen
    WHERE r.icao24 IS NOT NULL AND seen IS NOT NULL
)
SELECT icao24, count(DISTINCT report_id) AS reports, count(DISTINCT report_id) FILTER (matched > 0) AS matched_reports,
       count(DISTINCT report_id) FILTER (matched > 1) AS ambiguous_reports, count(DISTINCT row_id) AS flights_heard,
       min(seen) FILTER (matched = 0) AS first_unmatched
FROM matches GROUP BY icao24
