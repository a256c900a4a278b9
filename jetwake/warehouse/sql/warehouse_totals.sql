SELECT count(*) AS vuelos, (SELECT count(DISTINCT airport) FROM ends) AS aeropuertos,
       count(DISTINCT departure::DATE) AS dias
FROM flights
