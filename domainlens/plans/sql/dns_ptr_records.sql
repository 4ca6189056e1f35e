-- needs: _latest
, a AS (SELECT qname, records[1] AS x, true AS ok FROM latest WHERE rtype = 'A' AND status = 'ok'),
p AS (SELECT qname, records[-1] AS rr FROM latest WHERE rtype = 'PTR' AND status = 'ok')
SELECT r.domain,
  CASE WHEN a.ok IS NULL THEN 'None' WHEN p.rr IS NULL THEN NULL WHEN p.rr = a.x THEN 'None'
       ELSE regexp_replace(p.rr, '\.+$', '') END AS ptr
FROM resolved r LEFT JOIN a ON a.qname = r.domain LEFT JOIN p ON p.qname = a.x
