WITH rivals AS (
    SELECT row_id, departs, airport, candidate.icao AS rival,
           bool_or(candidate.horizdistance <= 2::BIGINT * metres) AS close_call
    FROM (SELECT *, unnest(candidates) AS candidate FROM known_ends)
    WHERE candidate.icao <> airport GROUP BY ALL
)
SELECT airport, rival, count(*) AS ends, count(*) FILTER (close_call) AS close_calls, count(*) / all_ends AS share
FROM rivals JOIN (SELECT airport, count(*) AS all_ends FROM known_ends GROUP BY airport) USING (airport)
GROUP BY airport, rival, all_ends
