SELECT row_id, track_length AS num_puntos_track, distancia_recorrida_km, distancia_directa_km, altitud_max_m,
       altitud_promedio_m, lat_origen, lon_origen, lat_destino, lon_destino
FROM measured
