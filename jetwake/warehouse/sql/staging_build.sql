SELECT icao24, departure AS hora_salida, arrival AS hora_llegada, callsign, source_file AS archivo_origen,
       departure::DATE AS fecha_vuelo, seconds / 60 AS duracion_minutos, origin AS aeropuerto_origen,
       destination AS aeropuerto_destino, calidad_origen, calidad_destino, track_length AS num_puntos_track,
       distancia_recorrida_km, distancia_directa_km, altitud_max_m, altitud_promedio_m,
       lat_origen, lon_origen, lat_destino, lon_destino
FROM measured
