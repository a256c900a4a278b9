SELECT icao24, departure AS hora_salida, arrival AS hora_llegada, departure::DATE AS fecha, origin AS origen,
       destination AS destino, source_file AS archivo_origen, track_length AS num_puntos_track, delivery AS load_number
FROM (FROM flights UNION ALL FROM added_flights)
