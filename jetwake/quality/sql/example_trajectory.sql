SELECT row_id, icao24, callsign, (generate_subscripts(track, 1) - 1)::INT AS punto,
       nullif(unnest(track).latitude, 'NaN') AS latitude, nullif(unnest(track).longitude, 'NaN') AS longitude
FROM (SELECT * FROM raw_flights WHERE len(track) > 50 ORDER BY source_file, row_id LIMIT 1)
