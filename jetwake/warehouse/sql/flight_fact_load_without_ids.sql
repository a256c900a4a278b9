SELECT icao24, callsign, departure AS hora_salida, arrival AS hora_llegada, departure::DATE AS fecha,
       origin AS origen, destination AS destino, seconds / 60 AS duracion_minutos, distancia_recorrida_km,
       distancia_directa_km, altitud_max_m, altitud_promedio_m, track_length AS num_puntos_track,
       calidad_origen, calidad_destino, source_file AS archivo_origen
FROM measured
