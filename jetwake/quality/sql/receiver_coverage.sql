SELECT receiver_id::BIGINT AS receiver_id, count(*) AS flights, count(DISTINCT icao24) AS aircraft,
       count(*) FILTER (list_unique(serials) = 1) AS sole_flights,
       count(*) FILTER (estdepartureairport IS NULL OR estarrivalairport IS NULL) AS unplaced_flights
FROM (SELECT *, unnest(list_distinct(serials)) AS receiver_id FROM flights)
WHERE receiver_id IS NOT NULL GROUP BY ALL
