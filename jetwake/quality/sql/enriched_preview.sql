SELECT row_id, icao24, callsign, origin AS aeropuerto_origen, destination AS aeropuerto_destino,
       seconds / 60 AS duracion_minutos, distancia_recorrida_km, distancia_directa_km, calidad_origen, calidad_destino
FROM measured ORDER BY source_file, row_id LIMIT 10
