-- needs: _latest
,
-- include: _profile
, d AS (
  SELECT lower(regexp_replace(regexp_replace(domain, '\.+$', ''), '[^a-zA-Z0-9.\-]', '', 'g')) AS name,
         ns, ip, country_dm
  FROM domain_feed WHERE feed_date = (SELECT max(feed_date) FROM domain_feed))
SELECT d.name AS domain, d.ns,
  CASE WHEN d.name IS NULL OR d.name = '' THEN NULL WHEN p.domain IS NULL OR p.ns = 'No Result' THEN 'error' ELSE p.ns END AS ns1,
  d.ip, d.country_dm,
  CASE WHEN d.name IS NULL OR d.name = '' THEN NULL ELSE ps2.suffix END AS suffix,
  CASE WHEN d.name IS NULL OR d.name = '' THEN NULL ELSE CASE WHEN p.domain IS NULL THEN 'None' ELSE p.a END END AS a,
  CASE WHEN d.name IS NULL OR d.name = '' THEN NULL ELSE CASE WHEN p.domain IS NULL THEN CAST(NULL AS BIGINT) ELSE p.ip_int END END AS ip_int,
  CASE WHEN d.name IS NULL OR d.name = '' THEN NULL ELSE CASE WHEN p.domain IS NULL THEN 'None' ELSE p.ptr END END AS ptr,
  CASE WHEN d.name IS NULL OR d.name = '' THEN NULL ELSE CASE WHEN p.domain IS NULL THEN 'none' ELSE p.cname END END AS cname,
  CASE WHEN d.name IS NULL OR d.name = '' THEN NULL ELSE CASE WHEN p.domain IS NULL THEN 'None' ELSE p.mx END END AS mx,
  CASE WHEN d.name IS NULL OR d.name = '' THEN NULL ELSE CASE WHEN p.domain IS NULL THEN CAST(NULL AS VARCHAR) ELSE p.mx_domain END END AS mx_domain,
  CASE WHEN d.name IS NULL OR d.name = '' THEN NULL ELSE CASE WHEN p.domain IS NULL THEN CAST(NULL AS VARCHAR) ELSE p.mx_suffix END END AS mx_suffix,
  CASE WHEN d.name IS NULL OR d.name = '' THEN NULL ELSE CASE WHEN p.domain IS NULL THEN 'None' ELSE p.spf END END AS spf,
  CASE WHEN d.name IS NULL OR d.name = '' THEN NULL ELSE CASE WHEN p.domain IS NULL THEN 'None' ELSE p.dmarc END END AS dmarc,
  CASE WHEN d.name IS NULL OR d.name = '' THEN NULL ELSE CASE WHEN p.domain IS NULL THEN 'None' ELSE p.www END END AS www,
  CASE WHEN d.name IS NULL OR d.name = '' THEN NULL ELSE CASE WHEN p.domain IS NULL THEN 'None' ELSE p.www_ptr END END AS www_ptr,
  CASE WHEN d.name IS NULL OR d.name = '' THEN NULL ELSE CASE WHEN p.domain IS NULL THEN 'none' ELSE p.www_cname END END AS www_cname,
  CASE WHEN d.name IS NULL OR d.name = '' THEN NULL ELSE CASE WHEN p.domain IS NULL THEN 'None' ELSE p.mail_a END END AS mail_a,
  CASE WHEN d.name IS NULL OR d.name = '' THEN NULL ELSE CASE WHEN p.domain IS NULL THEN 'None' ELSE p.mail_mx END END AS mail_mx,
  CASE WHEN d.name IS NULL OR d.name = '' THEN NULL ELSE CASE WHEN p.domain IS NULL THEN CAST(NULL AS VARCHAR) ELSE p.mail_mx_domain END END AS mail_mx_domain,
  CASE WHEN d.name IS NULL OR d.name = '' THEN NULL ELSE CASE WHEN p.domain IS NULL THEN CAST(NULL AS VARCHAR) ELSE p.mail_mx_suffix END END AS mail_mx_suffix,
  CASE WHEN d.name IS NULL OR d.name = '' THEN NULL ELSE CASE WHEN p.domain IS NULL THEN 'None' ELSE p.mail_spf END END AS mail_spf,
  CASE WHEN d.name IS NULL OR d.name = '' THEN NULL ELSE CASE WHEN p.domain IS NULL THEN 'None' ELSE p.mail_dmarc END END AS mail_dmarc,
  CASE WHEN d.name IS NULL OR d.name = '' THEN NULL ELSE CASE WHEN p.domain IS NULL THEN 'None' ELSE p.mail_ptr END END AS mail_ptr,
  CASE WHEN d.name IS NULL OR d.name = '' THEN NULL ELSE CASE WHEN p.domain IS NULL THEN CAST(NULL AS TIMESTAMP) ELSE p.refresh_date END END AS refresh_date
FROM d LEFT JOIN prof p ON p.domain = d.name LEFT JOIN psl ps2 ON ps2.host = d.name
