SELECT departure::DATE AS fecha, origin AS origen, calidad_origen, count(*) AS flights,
       count(DISTINCT icao24) AS aircraft, avg(seconds) / 60 AS mean_minutes
FROM flights GROUP BY CUBE (fecha, origen, calidad_origen) HAVING count(*) > 0
