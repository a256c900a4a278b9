SELECT a.row_id, a.origin, a.destination, a.seconds / 60 AS minutes, count(b.row_id) AS history_flights,
       if(history_flights >= 5, avg(b.seconds) / 60, NULL) AS baseline_minutes,
       a.seconds / 60 / baseline_minutes AS ratio
FROM routed a LEFT JOIN routed b
  ON b.origin = a.origin AND b.destination = a.destination
 AND b.lastseen < a.firstseen AND b.lastseen >= a.firstseen - 604800::BIGINT
GROUP BY a.row_id, a.origin, a.destination, a.seconds
