-- Clean DNS profile per resolved domain as CTE prof, plus threat lookup tl; needs _latest before it.
mxh AS (
  SELECT qname, regexp_replace(lower(regexp_extract(records[1], '^\S*\s+(.*)$', 1)), '\.+$', '') AS host
  FROM latest WHERE rtype = 'MX' AND status = 'ok'),
th AS (
  SELECT list_name, full_domain, regexp_replace(split_part(lower(full_domain), '/', 1), '\.+$', '') AS host
  FROM threat_hosts),
hosts AS (SELECT host FROM mxh UNION ALL SELECT domain FROM resolved UNION ALL SELECT host FROM th
          UNION ALL SELECT lower(regexp_replace(regexp_replace(domain, '\.+$', ''), '[^a-zA-Z0-9.\-]', '', 'g'))
          FROM domain_feed),
-- include: _psl
, tl AS (
  SELECT DISTINCT th.list_name, p.registered_domain AS domain FROM th JOIN psl p ON p.host = th.host
  WHERE p.registered_domain <> ''
    AND EXISTS (SELECT 1 FROM threat_hosts t WHERE t.list_name = th.list_name AND t.full_domain = p.registered_domain)),
ok AS (SELECT qname, rtype, records FROM latest WHERE status = 'ok'),
pt AS (SELECT qname, records[-1] AS rr FROM ok WHERE rtype = 'PTR'),
own AS (SELECT domain, unnest([domain, 'www.' || domain, 'mail.' || domain, '_dmarc.' || domain,
                               '_dmarc.mail.' || domain, 'default._bimi.' || domain]) AS q FROM resolved),
owned AS (SELECT o.domain, max(l.resolved_at) AS refresh_date FROM own o
          JOIN latest l ON l.qname = o.q AND l.rtype IN ('NS', 'A', 'CNAME', 'MX', 'TXT') GROUP BY o.domain),
sl AS (
  SELECT r.domain, ns.records AS ns_r, a.records AS a_r, c.records AS c_r, m.records AS m_r, t.records AS t_r,
    wa.records AS wa_r, wc.records AS wc_r, ma.records AS ma_r, mm.records AS mm_r, mt.records AS mt_r,
    dm.records AS dm_r, mdm.records AS mdm_r, bt.records AS bt_r, m.qname IS NOT NULL AS has_mx, mm.qname IS NOT NULL AS has_mmx,
    a.qname IS NOT NULL AS has_a, h1.host AS mx_host, h2.host AS mail_mx_host
  FROM resolved r
  LEFT JOIN ok ns ON ns.qname = r.domain AND ns.rtype = 'NS'
  LEFT JOIN ok a ON a.qname = r.domain AND a.rtype = 'A'
  LEFT JOIN ok c ON c.qname = r.domain AND c.rtype = 'CNAME'
  LEFT JOIN ok m ON m.qname = r.domain AND m.rtype = 'MX'
  LEFT JOIN ok t ON t.qname = r.domain AND t.rtype = 'TXT'
  LEFT JOIN ok wa ON wa.qname = 'www.' || r.domain AND wa.rtype = 'A'
  LEFT JOIN ok wc ON wc.qname = 'www.' || r.domain AND wc.rtype = 'CNAME'
  LEFT JOIN ok ma ON ma.qname = 'mail.' || r.domain AND ma.rtype = 'A'
  LEFT JOIN ok mm ON mm.qname = 'mail.' || r.domain AND mm.rtype = 'MX'
  LEFT JOIN ok mt ON mt.qname = 'mail.' || r.domain AND mt.rtype = 'TXT'
  LEFT JOIN ok dm ON dm.qname = '_dmarc.' || r.domain AND dm.rtype = 'TXT'
  LEFT JOIN ok mdm ON mdm.qname = '_dmarc.mail.' || r.domain AND mdm.rtype = 'TXT'
  LEFT JOIN ok bt ON bt.qname = 'default._bimi.' || r.domain AND bt.rtype = 'TXT'
  LEFT JOIN mxh h1 ON h1.qname = r.domain LEFT JOIN mxh h2 ON h2.qname = 'mail.' || r.domain),
tx AS (
  SELECT sl.*,
    CASE WHEN len(list_filter(a_r, lambda x: x IS NOT NULL)) > 0 THEN array_to_string(a_r, ', ') ELSE 'None' END AS a,
    CASE WHEN len(list_filter(wa_r, lambda x: x IS NOT NULL)) > 0 THEN array_to_string(wa_r, ', ') ELSE 'None' END AS www,
    CASE WHEN len(list_filter(ma_r, lambda x: x IS NOT NULL)) > 0 THEN array_to_string(ma_r, ', ') ELSE 'None' END AS mail_a,
    list_filter(t_r, lambda x: contains(lower(x), 'spf')) AS spf_h,
    list_filter(dm_r, lambda x: contains(lower(x), 'dmarc')) AS dm_h,
    list_filter(mt_r, lambda x: contains(lower(x), 'spf')) AS mspf_h,
    list_filter(mdm_r, lambda x: contains(lower(x), 'dmarc')) AS mdm_h
  FROM sl),
prof AS (
  SELECT tx.domain,
    coalesce(array_to_string(list_transform(ns_r, lambda x: regexp_replace(x, '\.+$', '')), ', '), 'No Result') AS ns,
    string_split(ps.suffix, '.')[-1] AS suffix,
    a,
    CAST(split_part(a_r[1], '.', 1) AS BIGINT) * 16777216 + CAST(split_part(a_r[1], '.', 2) AS BIGINT) * 65536
      + CAST(split_part(a_r[1], '.', 3) AS BIGINT) * 256 + CAST(split_part(a_r[1], '.', 4) AS BIGINT) AS ip_int,
    CASE WHEN NOT has_a THEN 'None' WHEN p1.qname IS NULL THEN NULL WHEN p1.rr = a_r[1] THEN 'None'
         ELSE regexp_replace(p1.rr, '\.+$', '') END AS ptr,
    lower(coalesce(array_to_string(list_transform(c_r, lambda x: regexp_replace(x, '\.+$', '')), ', '), 'None')) AS cname,
    coalesce(lower(rtrim(array_to_string(list_transform(m_r,
      lambda x: regexp_replace(regexp_replace(x, '^(\S*) ', '\1: '), '\.+$', '')), ', '), ', ')), 'None') AS mx,
    CASE WHEN mx_host IS NULL THEN NULL WHEN mx_host = '' THEN '' ELSE q1.registered_domain END AS mx_domain,
    CASE WHEN mx_host IS NULL THEN NULL WHEN mx_host = '' THEN '' ELSE q1.suffix END AS mx_suffix,
    CASE WHEN has_mx AND len(spf_h) > 0 THEN regexp_replace(regexp_replace(spf_h[-1], '^"+', ''), '"+$', '')
         ELSE 'None' END AS spf,
    CASE WHEN has_mx AND len(dm_h) > 0 THEN regexp_replace(regexp_replace(dm_h[-1], '^"+', ''), '"+$', '')
         ELSE 'None' END AS dmarc,
    CASE WHEN has_mx AND t_r IS NOT NULL THEN
         CASE WHEN len(spf_h) > 0 THEN regexp_replace(regexp_replace(spf_h[-1], '^"+', ''), '"+$', '')
              ELSE 'No SPF' END ELSE 'None' END AS spf_refresh,
    CASE WHEN has_mx AND dm_r IS NOT NULL THEN
         CASE WHEN len(dm_h) > 0 THEN regexp_replace(regexp_replace(dm_h[-1], '^"+', ''), '"+$', '')
              ELSE 'No DMARC' END ELSE 'None' END AS dmarc_refresh,
    CASE WHEN has_mmx AND mt_r IS NOT NULL THEN
         CASE WHEN len(mspf_h) > 0 THEN regexp_replace(regexp_replace(mspf_h[-1], '^"+', ''), '"+$', '')
              ELSE 'No SPF' END ELSE 'None' END AS mail_spf_refresh,
    CASE WHEN has_mmx AND mdm_r IS NOT NULL THEN
         CASE WHEN len(mdm_h) > 0 THEN regexp_replace(regexp_replace(mdm_h[-1], '^"+', ''), '"+$', '')
              ELSE 'No DMARC' END ELSE 'None' END AS mail_dmarc_refresh,
    CASE WHEN has_mx AND bt_r IS NOT NULL THEN bt_r[-1] ELSE 'None' END AS bimi,
    www,
    CASE WHEN www = 'None' THEN 'None' WHEN p2.qname IS NULL THEN NULL WHEN p2.rr = www THEN 'None'
         ELSE regexp_replace(p2.rr, '\.+$', '') END AS www_ptr,
    lower(coalesce(array_to_string(list_transform(wc_r, lambda x: regexp_replace(x, '\.+$', '')), ', '), 'None')) AS www_cname,
    mail_a,
    coalesce(lower(rtrim(array_to_string(list_transform(mm_r,
      lambda x: regexp_replace(regexp_replace(x, '^(\S*) ', '\1: '), '\.+$', '')), ', '), ', ')), 'None') AS mail_mx,
    CASE WHEN mail_mx_host IS NULL THEN NULL WHEN mail_mx_host = '' THEN '' ELSE q2.registered_domain END AS mail_mx_domain,
    CASE WHEN mail_mx_host IS NULL THEN NULL WHEN mail_mx_host = '' THEN '' ELSE q2.suffix END AS mail_mx_suffix,
    CASE WHEN has_mmx AND len(mspf_h) > 0 THEN regexp_replace(regexp_replace(mspf_h[-1], '^"+', ''), '"+$', '')
         ELSE 'None' END AS mail_spf,
    CASE WHEN has_mmx AND len(mdm_h) > 0 THEN regexp_replace(regexp_replace(mdm_h[-1], '^"+', ''), '"+$', '')
         ELSE 'None' END AS mail_dmarc,
    CASE WHEN mail_a = 'None' THEN 'None' WHEN p3.qname IS NULL THEN NULL WHEN p3.rr = mail_a THEN 'None'
         ELSE regexp_replace(p3.rr, '\.+$', '') END AS mail_ptr,
    o.refresh_date
  FROM tx
  LEFT JOIN psl ps ON ps.host = tx.domain
  LEFT JOIN psl q1 ON q1.host = tx.mx_host LEFT JOIN psl q2 ON q2.host = tx.mail_mx_host
  LEFT JOIN pt p1 ON p1.qname = tx.a_r[1] LEFT JOIN pt p2 ON p2.qname = tx.www LEFT JOIN pt p3 ON p3.qname = tx.mail_a
  LEFT JOIN owned o ON o.domain = tx.domain)
