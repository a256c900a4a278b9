SELECT make_timestamp(tick * 300000000) AS instant, count(*) AS flights, count(DISTINCT icao24) AS aircraft
FROM (SELECT icao24, unnest(range(ceil(firstseen / 300)::BIGINT, ceil(lastseen / 300)::BIGINT)) AS tick FROM flights)
GROUP BY tick
