-- needs: _latest
,
-- include: _mxhost
, hosts AS (SELECT host FROM mxh),
-- include: _psl
, ma AS (SELECT qname, records FROM latest WHERE rtype = 'A' AND status = 'ok'),
mm AS (SELECT qname, records FROM latest WHERE rtype = 'MX' AND status = 'ok'),
tx AS (SELECT qname, records FROM latest WHERE rtype = 'TXT' AND status = 'ok'),
pt AS (SELECT qname, records[-1] AS rr FROM latest WHERE rtype = 'PTR' AND status = 'ok'),
b AS (
  SELECT r.domain,
    CASE WHEN len(list_filter(ma.records, lambda x: x IS NOT NULL)) > 0 THEN array_to_string(ma.records, ', ')
         ELSE 'None' END AS mail_a,
    coalesce(lower(rtrim(array_to_string(list_transform(mm.records,
      lambda x: regexp_replace(regexp_replace(x, '^(\S*) ', '\1: '), '\.+$', '')), ', '), ', ')), 'None') AS mail_mx,
    CASE WHEN h.host IS NULL THEN NULL WHEN h.host = '' THEN '' ELSE p.registered_domain END AS mail_mx_domain,
    CASE WHEN h.host IS NULL THEN NULL WHEN h.host = '' THEN '' ELSE p.suffix END AS mail_mx_suffix,
    CASE WHEN mm.qname IS NOT NULL AND len(list_filter(t1.records, lambda x: contains(lower(x), 'spf'))) > 0
         THEN regexp_replace(regexp_replace(list_filter(t1.records, lambda x: contains(lower(x), 'spf'))[-1],
              '^"+', ''), '"+$', '') ELSE 'None' END AS mail_spf,
    CASE WHEN mm.qname IS NOT NULL AND len(list_filter(t2.records, lambda x: contains(lower(x), 'dmarc'))) > 0
         THEN regexp_replace(regexp_replace(list_filter(t2.records, lambda x: contains(lower(x), 'dmarc'))[-1],
              '^"+', ''), '"+$', '') ELSE 'None' END AS mail_dmarc
  FROM resolved r
  LEFT JOIN ma ON ma.qname = 'mail.' || r.domain LEFT JOIN mm ON mm.qname = 'mail.' || r.domain
  LEFT JOIN mxh h ON h.qname = 'mail.' || r.domain LEFT JOIN psl p ON p.host = h.host
  LEFT JOIN tx t1 ON t1.qname = 'mail.' || r.domain LEFT JOIN tx t2 ON t2.qname = '_dmarc.mail.' || r.domain)
SELECT b.domain, mail_a, mail_mx, mail_mx_domain, mail_mx_suffix, mail_spf, mail_dmarc,
  CASE WHEN mail_a = 'None' THEN 'None' WHEN pt.qname IS NULL THEN NULL WHEN pt.rr = mail_a THEN 'None'
       ELSE regexp_replace(pt.rr, '\.+$', '') END AS mail_ptr
FROM b LEFT JOIN pt ON pt.qname = b.mail_a
