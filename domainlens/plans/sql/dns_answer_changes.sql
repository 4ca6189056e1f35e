WITH a AS (SELECT * FROM dns_answers UNION ALL SELECT * FROM dns_rechecks),
t AS (SELECT qname, rtype, resolved_at, CASE WHEN bool_or(status = 'ok') THEN 'ok' ELSE 'error' END AS status,
             row_number() OVER (PARTITION BY qname, rtype ORDER BY resolved_at DESC) AS age
      FROM a GROUP BY qname, rtype, resolved_at),
r AS (SELECT DISTINCT t.qname, t.rtype, t.age, CASE WHEN t.rtype = 'TXT' THEN rdata ELSE lower(rdata) END AS rec
      FROM t JOIN a USING (qname, rtype, resolved_at) WHERE a.status = 'ok' AND rdata IS NOT NULL AND age <= 2),
d AS (SELECT qname, rtype, rec, min(age) AS age FROM r GROUP BY qname, rtype, rec HAVING count(*) = 1),
s AS (SELECT qname, rtype, list(rec ORDER BY rec) FILTER (age = 2) AS removed, list(rec ORDER BY rec) FILTER (age = 1) AS added
      FROM d GROUP BY qname, rtype)
SELECT n.qname, n.rtype, o.resolved_at AS previous_at, n.resolved_at, o.status AS previous_status, n.status,
       coalesce(s.removed, []) AS removed, coalesce(s.added, []) AS added,
       o.status <> n.status OR s.qname IS NOT NULL AS changed
FROM t n JOIN t o ON o.qname = n.qname AND o.rtype = n.rtype AND n.age = 1 AND o.age = 2
LEFT JOIN s ON s.qname = n.qname AND s.rtype = n.rtype
