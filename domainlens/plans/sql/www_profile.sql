-- needs: _latest
, a AS (SELECT qname, array_to_string(records, ', ') AS w FROM latest WHERE rtype = 'A' AND status = 'ok'),
c AS (SELECT qname, records FROM latest WHERE rtype = 'CNAME' AND status = 'ok'),
p AS (SELECT qname, records[-1] AS rr FROM latest WHERE rtype = 'PTR' AND status = 'ok')
SELECT r.domain, coalesce(a.w, 'None') AS www,
  CASE WHEN a.w IS NULL THEN 'None' WHEN p.rr IS NULL THEN NULL WHEN p.rr = a.w THEN 'None'
       ELSE regexp_replace(p.rr, '\.+$', '') END AS www_ptr,
  lower(coalesce(array_to_string(list_transform(c.records, lambda x: regexp_replace(x, '\.+$', '')), ', '), 'None')) AS www_cname
FROM resolved r LEFT JOIN a ON a.qname = 'www.' || r.domain
LEFT JOIN c ON c.qname = 'www.' || r.domain LEFT JOIN p ON p.qname = a.w
