WITH legs AS (SELECT * FROM routed WHERE origin <> destination),
offers AS (
    SELECT a.row_id, a.destination AS airport, a.arrival::DATE AS arrival_date, count(d.row_id) AS choices
    FROM legs a LEFT JOIN legs d
      ON d.origin = a.destination AND d.destination <> a.origin
     AND d.firstseen BETWEEN a.lastseen + 2700::BIGINT AND a.lastseen + 10800::BIGINT
    GROUP BY ALL
)
SELECT airport, arrival_date, count(*) AS arrivals, sum(choices)::BIGINT AS connections,
       count(*) FILTER (choices > 0) AS connected_arrivals, max(choices) AS max_connections
FROM offers GROUP BY airport, arrival_date
