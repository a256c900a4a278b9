WITH judged AS (
    SELECT row_id, source_file, first(row_id) OVER copies AS original,
           claims IS DISTINCT FROM first(claims) OVER copies AS differs,
           CASE WHEN icao24 IS NULL OR firstseen IS NULL OR lastseen IS NULL THEN 'null_key'
                WHEN row_number() OVER copies > 1 THEN 'duplicate'
                WHEN lastseen <= firstseen THEN 'bad_duration' END AS reason
    FROM (SELECT *, [callsign, estdepartureairport, estarrivalairport] AS claims FROM raw_flights)
    WINDOW copies AS (PARTITION BY icao24, firstseen, lastseen ORDER BY source_file, row_id)
)
SELECT row_id, source_file, reason, if(reason = 'duplicate', original, NULL) AS first_row_id,
       if(reason = 'duplicate', differs, NULL) AS conflicting
FROM judged WHERE reason IS NOT NULL
