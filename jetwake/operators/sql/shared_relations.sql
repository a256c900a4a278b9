-- The relations on which the other statements build. DuckDB evaluates only those that a statement uses.
WITH valid_rows AS (
    SELECT *,
           coalesce(estdepartureairport, 'DESCONOCIDO') AS origin,
           coalesce(estarrivalairport, 'DESCONOCIDO') AS destination,
           lastseen::BIGINT - firstseen AS seconds,
           make_timestamp(firstseen * 1000000::BIGINT) AS departure,
           make_timestamp(lastseen * 1000000::BIGINT) AS arrival,
           coalesce(len(track), 0)::INT AS track_length,
           CASE WHEN estdepartureairporthorizdistance IS NULL THEN 'sin_dato'
                WHEN estdepartureairporthorizdistance > 15000 THEN 'baja'
                WHEN estdepartureairporthorizdistance <= 5000 AND departureairportcandidatescount <= 1 THEN 'alta'
                ELSE 'media' END AS calidad_origen,
           CASE WHEN estarrivalairporthorizdistance IS NULL THEN 'sin_dato'
                WHEN estarrivalairporthorizdistance > 15000 THEN 'baja'
                WHEN estarrivalairporthorizdistance <= 5000 AND arrivalairportcandidatescount <= 1 THEN 'alta'
                ELSE 'media' END AS calidad_destino
    FROM (SELECT *, 1 AS delivery FROM raw_flights UNION ALL SELECT *, 2 FROM new_flights)
    WHERE icao24 IS NOT NULL AND lastseen > firstseen
),
first_copies AS (
    SELECT * FROM valid_rows
    QUALIFY row_number() OVER (PARTITION BY delivery, icao24, firstseen, lastseen ORDER BY source_file, row_id) = 1
),
flights AS (SELECT * FROM first_copies WHERE delivery = 1),
delivered_flights AS (SELECT * FROM first_copies WHERE delivery = 2),
added_flights AS (SELECT * FROM delivered_flights ANTI JOIN flights USING (icao24, firstseen, lastseen)),
corrections AS (
    SELECT * FROM valid_rows WHERE delivery = 2
    QUALIFY row_number() OVER (PARTITION BY icao24, firstseen, lastseen ORDER BY source_file DESC, row_id DESC) = 1
),
routed AS (SELECT * FROM flights WHERE 'DESCONOCIDO' NOT IN (origin, destination)),
ends AS (
    SELECT row_id, icao24, true AS departs, origin AS airport, departure AS moment, track[1] AS entry,
           estdepartureairporthorizdistance AS metres, otherdepartureairportcandidates AS candidates
    FROM flights
    UNION ALL
    SELECT row_id, icao24, false, destination, arrival, track[-1],
           estarrivalairporthorizdistance, otherarrivalairportcandidates
    FROM flights
),
known_ends AS (SELECT * FROM ends WHERE airport <> 'DESCONOCIDO'),

-- Hourly departures, and each airport's capacity.
slots AS (
    SELECT airport, date_trunc('hour', moment) AS hour_start, count(*) AS demand
    FROM known_ends WHERE departs GROUP BY ALL
),
capacities AS (
    SELECT airport, round(quantile_cont(demand, 0.9) * 10) / 10 AS capacity
    FROM slots GROUP BY airport HAVING count(*) >= 10
),
most_saturated AS (
    SELECT *, ((2000 * demand + (10 * capacity)::BIGINT) // (20 * capacity)::BIGINT) / 100 AS saturation
    FROM slots JOIN capacities USING (airport)
    ORDER BY saturation DESC, airport, hour_start LIMIT 50
),

-- Flights of both deliveries against the first delivery's routes, classed in integer arithmetic.
baselines AS (
    SELECT origin, destination, count(*)::HUGEINT AS n, sum(seconds) AS total,
           sum(seconds::HUGEINT * seconds) AS squares
    FROM routed GROUP BY origin, destination HAVING count(*) >= 5
),
scored_copies AS (
    SELECT *, n * seconds - total AS excess, excess / (60 * n) AS delay, total / (60 * n) AS route_minutes,
           CASE WHEN excess * excess <= n * squares - total * total THEN 'dentro_de_lo_normal'
                WHEN excess > 0 THEN 'mas_lento_que_lo_usual'
                WHEN excess < 0 THEN 'mas_rapido_que_lo_usual' END AS regularity
    FROM first_copies LEFT JOIN baselines USING (origin, destination)
),
scored AS (SELECT * FROM scored_copies WHERE delivery = 1 AND delay IS NOT NULL),

-- Track entries in list order, with null for values that are not finite.
entries AS (
    SELECT row_id, icao24, place, entry.time, entry.heading, entry.onground,
           if(isfinite(entry.latitude), entry.latitude, NULL) AS latitude,
           if(isfinite(entry.longitude), entry.longitude, NULL) AS longitude,
           if(isfinite(entry.altitude), entry.altitude, NULL) AS altitude
    FROM (SELECT row_id, icao24, unnest(track) AS entry, generate_subscripts(track, 1) AS place FROM flights)
),
track_totals AS (
    SELECT a.row_id,
           coalesce(sum(12742 * asin(least(1, sqrt(abs(
               sin(radians(b.latitude - a.latitude) / 2) ^ 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2
           ))))) FILTER (a.latitude + a.longitude + b.latitude + b.longitude IS NOT NULL), 0) AS km,
           max(a.altitude) AS altitud_max_m, avg(a.altitude) AS altitud_promedio_m,
           first(a.latitude ORDER BY a.place) AS lat_origen, first(a.longitude ORDER BY a.place) AS lon_origen,
           last(a.latitude ORDER BY a.place) AS lat_destino, last(a.longitude ORDER BY a.place) AS lon_destino,
           bool_and(coalesce(abs(a.latitude) <= 90 AND abs(a.longitude) <= 180, false)) AS all_on_globe
    FROM entries a LEFT JOIN entries b ON b.row_id = a.row_id AND b.place = a.place + 1
    GROUP BY a.row_id
),
measured AS (
    SELECT *, if(track_length > 1, km, NULL) AS distancia_recorrida_km,
           if(track_length > 1 AND lat_origen + lon_origen + lat_destino + lon_destino IS NOT NULL,
              12742 * asin(least(1, sqrt(abs(
                  sin(radians(lat_destino - lat_origen) / 2) ^ 2 + cos(radians(lat_origen))
                  * cos(radians(lat_destino)) * sin(radians(lon_destino - lon_origen) / 2) ^ 2
              )))), NULL) AS distancia_directa_km
    FROM flights LEFT JOIN track_totals USING (row_id)
),

-- Usable track points in time order, each beside the next.
points AS (
    SELECT *, lead(time) OVER in_order::BIGINT AS next_time, lead(latitude) OVER in_order AS next_latitude,
           lead(longitude) OVER in_order AS next_longitude, lead(altitude) OVER in_order AS next_altitude
    FROM (
        SELECT * FROM entries WHERE time IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
        QUALIFY row_number() OVER (PARTITION BY row_id, time ORDER BY place) = 1
    )
    WINDOW in_order AS (PARTITION BY row_id ORDER BY time)
),

-- Flights that are heard to cross the ring of 40 nautical miles around their destination, and end near it.
approaching AS (
    SELECT row_id, destination AS airport, time, next_time - time AS leg_s, radians(a.latitude) AS home,
           radians(p.latitude) AS here, radians(p.longitude - a.longitude) AS span,
           radians(next_latitude) - here AS northward,
           radians((next_longitude - p.longitude + 540) % 360 - 180) AS eastward,
           12742 * asin(least(1, sqrt(sin((here - home) / 2) ^ 2 + cos(home) * cos(here) * sin(span / 2) ^ 2))) AS km,
           12742 * asin(least(1, sqrt(
               sin(northward / 2) ^ 2 + cos(here) * cos(here + northward) * sin(eastward / 2) ^ 2
           ))) AS leg_km
    FROM points p JOIN flights USING (row_id)
    JOIN (FROM airports WHERE isfinite(latitude + longitude)) a ON airport_code = estarrivalairport
),
ring_crossings AS (
    SELECT *, lead(km) OVER (PARTITION BY row_id ORDER BY time) AS next_km, (km - 74.08) / (km - next_km) AS along,
           max(time) OVER (PARTITION BY row_id) AS landed, arg_max(km, time) OVER (PARTITION BY row_id) AS landed_km
    FROM approaching QUALIFY km > 74.08 AND next_km <= 74.08 AND leg_km * 3600 <= 1500 * leg_s
),
terminal_passages AS (
    SELECT row_id, airport, (landed::BIGINT - time - along * leg_s) / 60 AS minutes,
           here + along * northward AS lat, span + along * eastward AS lon,
           degrees(atan2(sin(lon) * cos(lat), cos(home) * sin(lat) - sin(home) * cos(lat) * cos(lon))) AS bearing
    FROM (SELECT DISTINCT ON (row_id) * FROM ring_crossings ORDER BY row_id, time)
    WHERE leg_s <= 600 AND landed_km <= 15 AND (74.08 - landed_km) * 60 <= 1500 * minutes
),

-- The edges of the sectors whose boundary is complete, once for each whole degree of longitude the sector covers.
sector_edges AS (
    SELECT sector_id, floor_m, ceiling_m, a.latitude AS a_lat, a.longitude AS a_lon,
           b.latitude AS b_lat, b.longitude AS b_lon, least(a_lat, b_lat) AS south, greatest(a_lat, b_lat) AS north,
           unnest(generate_series(floor(west)::BIGINT, floor(east)::BIGINT)) AS meridian
    FROM (
        SELECT *, unnest(boundary) AS a, unnest(boundary[2:] || boundary[:1]) AS b,
               list_min([corner.longitude FOR corner IN boundary]) AS west,
               list_max([corner.longitude FOR corner IN boundary]) AS east
        FROM sectors
        WHERE len([corner FOR corner IN boundary IF isfinite(corner.latitude + corner.longitude)]) = len(boundary)
    )
),
entries_in_sectors AS (
    SELECT row_id, place, time, sector_id
    FROM entries JOIN sector_edges
      ON floor(longitude) = meridian AND latitude >= south AND latitude < north
     AND altitude >= floor_m AND altitude < ceiling_m
    WHERE longitude < (b_lon - a_lon) * (latitude - a_lat) / (b_lat - a_lat) + a_lon
    GROUP BY ALL HAVING count(*) % 2 = 1
),
crossings AS (
    SELECT row_id, sector_id, min(time) AS entry_time, max(time) AS exit_time, count(*)::INT AS points
    FROM (
        SELECT *, step - row_number() OVER (PARTITION BY row_id, sector_id ORDER BY step) AS run
        FROM (
            SELECT row_id, place, row_number() OVER (PARTITION BY row_id ORDER BY time) AS step
            FROM points WHERE altitude IS NOT NULL
        )
        JOIN entries_in_sectors USING (row_id, place)
    )
    GROUP BY row_id, sector_id, run
),
reports AS (SELECT DISTINCT ON (report_id) * FROM position_reports)
