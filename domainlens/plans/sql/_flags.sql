-- Per resolved domain: mx_domain, mail_mx_domain, ptr and the parking evidence; needs _latest before it.
mxh AS (
  SELECT qname, regexp_replace(lower(regexp_extract(records[1], '^\S*\s+(.*)$', 1)), '\.+$', '') AS host
  FROM latest WHERE rtype = 'MX' AND status = 'ok'),
hosts AS (SELECT host FROM mxh),
-- include: _psl
, mxd AS (SELECT m.qname, CASE WHEN m.host IS NULL THEN NULL WHEN m.host = '' THEN '' ELSE p.registered_domain END AS mx_domain
          FROM mxh m LEFT JOIN psl p ON p.host = m.host),
fa AS (SELECT qname, records[1] AS x FROM latest WHERE rtype = 'A' AND status = 'ok'),
pt AS (SELECT qname, records[-1] AS rr FROM latest WHERE rtype = 'PTR' AND status = 'ok'),
fl AS (
  SELECT r.domain, m1.mx_domain, m2.mx_domain AS mail_mx_domain,
    CASE WHEN fa.qname IS NULL THEN 'None' WHEN pt.qname IS NULL THEN NULL WHEN pt.rr = fa.x THEN 'None'
         ELSE regexp_replace(pt.rr, '\.+$', '') END AS ptr
  FROM resolved r LEFT JOIN mxd m1 ON m1.qname = r.domain LEFT JOIN mxd m2 ON m2.qname = 'mail.' || r.domain
  LEFT JOIN fa ON fa.qname = r.domain LEFT JOIN pt ON pt.qname = fa.x),
st AS (SELECT mx_domain, bool_or(coalesce(mx_status_flag = 'Parked Domain', false)) AS parked
       FROM mx_status GROUP BY mx_domain),
wc AS (SELECT qname, records FROM latest WHERE rtype = 'CNAME' AND status = 'ok'),
nsr AS (SELECT qname, records FROM latest WHERE rtype = 'NS' AND status = 'ok'),
ar AS (SELECT qname, records FROM latest WHERE rtype = 'A' AND status = 'ok')
