SELECT strftime(fecha, '%Y%m%d')::BIGINT AS fecha_id, fecha, year(fecha)::INT AS anio, month(fecha)::INT AS mes,
       day(fecha)::INT AS dia, (isodow(fecha) - 1)::INT AS dia_semana,
       ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(fecha)] AS nombre_dia,
       isodow(fecha) > 5 AS es_fin_de_semana
FROM (SELECT DISTINCT departure::DATE AS fecha FROM flights)
