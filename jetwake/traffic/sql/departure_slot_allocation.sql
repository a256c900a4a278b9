-- The queue is served one flight at a time.
WITH RECURSIVE waiting AS MATERIALIZED (
    SELECT row_id, airport, firstseen, ceil(capacity)::BIGINT AS hourly_limit, floor(firstseen / 3600)::BIGINT AS own,
           row_number() OVER (PARTITION BY airport ORDER BY firstseen, row_id) AS turn
    FROM flights JOIN capacities ON airport = origin
),
served AS (
    SELECT *, own AS slot, 1 AS taken FROM waiting WHERE turn = 1
    UNION ALL
    SELECT w.*, greatest(w.own, s.slot + (s.taken = s.hourly_limit)::INT),
           if(w.own > s.slot OR s.taken = s.hourly_limit, 1, s.taken + 1)
    FROM served s JOIN waiting w ON w.airport = s.airport AND w.turn = s.turn + 1
)
SELECT row_id, airport, hourly_limit, make_timestamp(slot * 3600000000) AS slot_start,
       if(slot = own, 0, slot * 3600 - firstseen) AS delay_s
FROM served
