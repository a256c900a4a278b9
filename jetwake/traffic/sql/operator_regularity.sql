SELECT if(regexp_full_match(trim(callsign, ' '), '[A-Za-z]{3}[0-9][A-Za-z0-9]{0,4}'),
          upper(trim(callsign, ' ')[:3]), 'OTHER') AS operator_code,
       count(*) AS flights, count(DISTINCT icao24) AS aircraft, avg(delay) AS mean_delay_minutes,
       count(*) FILTER (regularity = 'mas_lento_que_lo_usual') AS slow_flights
FROM scored GROUP BY operator_code
