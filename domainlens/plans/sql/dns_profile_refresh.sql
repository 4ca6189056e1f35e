-- needs: _latest
,
-- include: _profile
, fn AS (
  SELECT *, lower(regexp_replace(regexp_replace(domain, '\.+$', ''), '[^a-zA-Z0-9.\-]', '', 'g')) AS name
  FROM domain_feed),
lst AS (
  SELECT name, ns, ip, country_dm, row_number() OVER (PARTITION BY name ORDER BY feed_date DESC,
      ns ASC NULLS LAST, ip ASC NULLS LAST, country_dm ASC NULLS LAST, web_server ASC NULLS LAST,
      email ASC NULLS LAST, alexa_rank ASC NULLS LAST, phone ASC NULLS LAST, domain ASC NULLS LAST) AS rn
  FROM fn WHERE name IS NOT NULL AND name <> '')
SELECT p.domain, l.ns, l.ip, l.country_dm, p.suffix, p.a, p.ip_int, p.ptr, p.cname, p.mx, p.mx_domain,
  p.mx_suffix, p.spf_refresh AS spf, p.dmarc_refresh AS dmarc, p.bimi, p.www, p.www_ptr, p.www_cname, p.mail_a,
  p.mail_mx, p.mail_mx_domain, p.mail_mx_suffix, p.mail_spf_refresh AS mail_spf,
  p.mail_dmarc_refresh AS mail_dmarc, p.mail_ptr, p.refresh_date
FROM prof p LEFT JOIN lst l ON l.name = p.domain AND l.rn = 1
