WITH windows AS (
    SELECT a.origin AS airport, a.departure AS peak_start, count(DISTINCT b.row_id) AS peak_departures
    FROM flights a JOIN flights b
      ON b.origin = a.origin AND b.firstseen >= a.firstseen AND b.firstseen < a.firstseen + 3600::BIGINT
    WHERE a.origin <> 'DESCONOCIDO' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY airport ORDER BY peak_departures DESC, peak_start) = 1
)
SELECT * FROM windows JOIN (SELECT airport, max(demand) AS clock_hour_peak FROM slots GROUP BY airport) USING (airport)
