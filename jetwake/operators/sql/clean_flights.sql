SELECT icao24, firstseen, lastseen, row_id, callsign, estdepartureairport, estarrivalairport,
       source_file AS archivo_origen, seconds / 60 AS duracion_minutos
FROM flights
