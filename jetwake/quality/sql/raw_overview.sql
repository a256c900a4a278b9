SELECT make_timestamp(min(firstseen) * 1000000::BIGINT) AS desde,
       make_timestamp(max(firstseen) * 1000000::BIGINT) AS hasta, count(*) AS vuelos,
       count(DISTINCT estdepartureairport) AS origenes, count(DISTINCT estarrivalairport) AS destinos
FROM raw_flights
