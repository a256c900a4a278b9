SELECT icao24, firstseen, lastseen, callsign, origin AS origen, destination AS destino,
       track_length AS num_puntos_track, source_file AS archivo_origen, 'kept' AS action
FROM flights ANTI JOIN corrections USING (icao24, firstseen, lastseen)
UNION ALL
SELECT icao24, firstseen, lastseen, c.callsign, c.origin, c.destination, c.track_length, c.source_file,
       CASE WHEN f.row_id IS NULL THEN 'inserted'
            WHEN c.callsign IS DISTINCT FROM f.callsign OR c.origin <> f.origin OR c.destination <> f.destination
                 OR c.track_length <> f.track_length THEN 'updated'
            ELSE 'confirmed' END
FROM corrections c LEFT JOIN flights f USING (icao24, firstseen, lastseen)
