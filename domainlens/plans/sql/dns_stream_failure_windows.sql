WITH l AS (
  SELECT qname, rtype, resolved_at, bool_or(status = 'ok') AS ok FROM dns_answers GROUP BY ALL)
SELECT date_trunc('hour', resolved_at) AS window_start, rtype, count(*) AS lookups,
       count(*) FILTER (WHERE NOT ok) AS failed
FROM l GROUP BY ALL
