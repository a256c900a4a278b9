SELECT airport AS aeropuerto, hour_start AS franja_horaria, demand AS demanda, capacity AS capacidad_estimada,
       saturation AS indice_saturacion, true AS saturado
FROM most_saturated WHERE demand > capacity
