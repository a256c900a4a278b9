SELECT origin AS origen, destination AS destino, icao24, callsign, departure AS hora_salida, arrival AS hora_llegada,
       seconds / 60 AS duracion_minutos, route_minutes AS duracion_promedio_ruta,
       delay AS retraso_relativo_minutos, regularity AS clasificacion
FROM scored
