WITH d AS (SELECT DISTINCT ip FROM domain_feed WHERE ip IS NOT NULL),
f AS (SELECT ip, split_part(ip, ',', 1) AS t FROM d)
SELECT ip,
  CASE WHEN regexp_full_match(t, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3}')
       THEN CAST(split_part(t, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(t, '.', 2) AS BIGINT) * 65536
          + CAST(split_part(t, '.', 3) AS BIGINT) * 256 + CAST(split_part(t, '.', 4) AS BIGINT) END AS ip_int
FROM f
