SELECT airport, count(*) AS operations, count(*) FILTER (metres <= 15000) AS trusted_operations,
       trusted_operations / operations AS trusted_share,
       rank() OVER (ORDER BY operations DESC)::INT AS rank_all,
       rank() OVER (ORDER BY trusted_operations DESC)::INT AS rank_trusted
FROM known_ends GROUP BY airport
