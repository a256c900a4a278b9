SELECT * FROM (SELECT count(*) - count(COLUMNS(*)) FROM raw_flights) UNPIVOT (nulos FOR columna IN (COLUMNS(*)))
WHERE nulos > 0
