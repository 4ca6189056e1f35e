WITH l AS (
  SELECT qname, rtype, resolved_at, bool_or(status = 'ok') AS ok
  FROM (SELECT * FROM dns_answers UNION ALL BY NAME SELECT * FROM dns_rechecks)
  WHERE resolved_at <= TIMESTAMP '2026-12-01' GROUP BY ALL),
q AS (SELECT qname, rtype, max(resolved_at) AS last_tried, max(resolved_at) FILTER (ok) AS last_ok FROM l GROUP BY ALL),
f AS (
  SELECT q.qname, q.rtype, q.last_tried,
    (SELECT count(*) FROM l WHERE l.qname = q.qname AND l.rtype = q.rtype
       AND (q.last_ok IS NULL OR l.resolved_at > q.last_ok)) AS failures
  FROM q),
d AS (
  SELECT *, last_tried + to_days(CAST(CASE WHEN failures = 0 OR failures > 5 THEN 30 ELSE 2 ** (failures - 1) END AS INTEGER)) AS due_at
  FROM f)
SELECT qname, rtype, failures, last_tried, due_at,
  (row_number() OVER (ORDER BY due_at, qname, rtype) - 1) // 50000 AS batch
FROM d WHERE due_at <= TIMESTAMP '2026-12-01'
