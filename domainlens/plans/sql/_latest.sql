-- Shared prefix: latest lookup per (qname, rtype) with ordered ok records.
WITH mxt AS (
  SELECT qname, rtype, max(resolved_at) AS t FROM dns_answers GROUP BY qname, rtype),
recs AS (
  SELECT DISTINCT a.qname, a.rtype, a.pos, a.rdata
  FROM dns_answers a JOIN mxt m ON a.qname = m.qname AND a.rtype = m.rtype AND a.resolved_at = m.t
  WHERE a.status = 'ok'),
agg AS (
  SELECT qname, rtype, list(rdata ORDER BY pos NULLS LAST, rdata NULLS LAST) AS records FROM recs GROUP BY qname, rtype),
latest AS (
  SELECT m.qname, m.rtype, m.t AS resolved_at,
         CASE WHEN agg.records IS NOT NULL THEN 'ok' ELSE 'error' END AS status, agg.records
  FROM mxt m LEFT JOIN agg ON m.qname = agg.qname AND m.rtype = agg.rtype),
resolved AS (SELECT DISTINCT qname AS domain FROM dns_answers WHERE rtype = 'NS')
