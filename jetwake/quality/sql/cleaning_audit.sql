WITH keyed AS (
    SELECT icao24, firstseen, lastseen FROM raw_flights
    WHERE icao24 IS NOT NULL AND firstseen IS NOT NULL AND lastseen IS NOT NULL
)
SELECT received AS entrada, received - complete AS claves_nulas, complete - different AS duplicadas,
       different - kept AS duracion_invalida, received - kept AS eliminadas, kept AS salida
FROM (
    SELECT (SELECT count(*) FROM raw_flights) AS received, (SELECT count(*) FROM keyed) AS complete,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM keyed)) AS different, (SELECT count(*) FROM flights) AS kept
)
