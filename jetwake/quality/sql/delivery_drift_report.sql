WITH described AS (
    SELECT *, list_max([it.altitude FOR it IN track IF isfinite(it.altitude)]) AS top_m,
           list_sum([
               12742 * asin(least(1, sqrt(abs(
                   sin(radians(track[i + 1].latitude - track[i].latitude) / 2) ^ 2
                   + cos(radians(track[i].latitude)) * cos(radians(track[i + 1].latitude))
                   * sin(radians(track[i + 1].longitude - track[i].longitude) / 2) ^ 2
               ))))
               FOR i IN range(1, track_length)
               IF isfinite(track[i].latitude + track[i].longitude + track[i + 1].latitude + track[i + 1].longitude)
           ]) AS km
    FROM first_copies
),
measures AS (
    SELECT unnest(['duracion_minutos', 'num_puntos_track', 'altitud_max_m', 'distancia_recorrida_km',
                   'aeropuerto_origen', 'aeropuerto_destino', 'calidad_origen', 'calidad_destino']) AS measure,
           unnest(range(1, 9)) AS place
),
observed AS (
    SELECT measure, delivery,
           [seconds / 60, track_length, top_m, if(track_length > 1, floor(coalesce(km, 0)), NULL)][place] AS number,
           [NULL, NULL, NULL, NULL, origin, destination, calidad_origen, calidad_destino][place] AS label,
           number IS NOT NULL OR label IS NOT NULL AS present
    FROM measures LEFT JOIN described ON true
),
totals AS (
    SELECT measure,
           count(*) FILTER (delivery = 1 AND present) AS history_values,
           count(*) FILTER (delivery = 1 AND NOT present) AS history_nulls,
           count(*) FILTER (delivery = 2 AND present) AS delivery_values,
           count(*) FILTER (delivery = 2 AND NOT present) AS delivery_nulls
    FROM observed GROUP BY measure
),
shifts AS (
    SELECT measure, number, sum(if(delivery = 1, 1 / history_values, -1 / delivery_values)) AS shift,
           sum(shift) OVER (PARTITION BY measure ORDER BY number) AS cumulative
    FROM observed JOIN totals USING (measure)
    WHERE present AND history_values * delivery_values > 0 GROUP BY measure, number, label
)
SELECT * FROM totals LEFT JOIN (
    SELECT measure, if(count(number) > 0, max(abs(cumulative)), sum(abs(shift)) / 2) AS drift
    FROM shifts GROUP BY measure
) USING (measure)
