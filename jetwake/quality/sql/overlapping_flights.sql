SELECT a.row_id, a.icao24, count(*) AS overlap_count,
       max(least(a.lastseen, b.lastseen)::BIGINT - greatest(a.firstseen, b.firstseen)) AS longest_overlap_s
FROM flights a JOIN flights b
  ON a.icao24 = b.icao24 AND a.row_id <> b.row_id AND a.firstseen < b.lastseen AND b.firstseen < a.lastseen
GROUP BY ALL
