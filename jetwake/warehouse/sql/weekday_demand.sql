SELECT ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(departure)] AS nombre_dia,
       (isodow(departure) - 1)::INT AS dia_semana, isodow(departure) > 5 AS es_fin_de_semana, count(*) AS num_vuelos
FROM flights GROUP BY ALL
