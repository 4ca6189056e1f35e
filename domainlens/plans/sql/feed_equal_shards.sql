WITH o AS (
  SELECT feed_date, domain, row_number() OVER (ORDER BY feed_date, domain NULLS FIRST) AS pos,
         count(*) OVER () AS n
  FROM domain_feed)
SELECT CAST(CASE WHEN n < 10 THEN 10 ELSE least(floor((pos - 1) / (n // 10)) + 1, 10) END AS INTEGER) AS shard,
       feed_date, domain
FROM o
