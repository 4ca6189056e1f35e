-- needs: _latest
,
-- include: _profile
, tf AS (SELECT domain, bool_or(list_name = 'phishing') AS is_phishing, bool_or(list_name = 'malware') AS is_malware
         FROM tl GROUP BY domain),
cd AS (SELECT domain, CAST(min(create_date) AS TIMESTAMP) AS create_date FROM creation_dates GROUP BY domain),
sx AS (SELECT *, row_number() OVER (PARTITION BY suffix ORDER BY mx_status_flag NULLS LAST, mbp NULLS LAST,
                                    type NULLS LAST, country NULLS LAST) AS rn FROM mx_suffix),
j AS (
  SELECT p.*, CAST(NULL AS VARCHAR) AS tld_country, CAST(NULL AS VARCHAR) AS tld_manager, s.mbp AS s_mbp, s.type AS s_type, s.country AS s_country,
    s.mx_status_flag AS s_flag, coalesce(s.is_disposable, false) AS is_disposable,
    coalesce(s.is_known_mbp, false) AS is_known_mbp, coalesce(tf.is_phishing, false) AS is_phishing,
    coalesce(tf.is_malware, false) AS is_malware, CAST(NULL AS VARCHAR) AS wm_country,
    CAST(NULL AS VARCHAR) AS wm_group, false AS is_webmail, CAST(NULL AS INTEGER) AS top_domain_rank,
    CAST(NULL AS VARCHAR) AS isp, CAST(NULL AS VARCHAR) AS isp_country, CAST(NULL AS TIMESTAMP) AS create_date
  FROM prof p
  LEFT JOIN mx_status s ON s.mx_domain = p.mx_domain
  LEFT JOIN tf ON tf.domain = p.domain),
f AS (
  SELECT j.*,
    CASE WHEN spf = 'None' THEN NULL WHEN spf = 'v=spf1 -all' THEN true ELSE false END AS is_spf_block,
    coalesce(s_flag = 'Parked Domain', false) OR coalesce(contains(lower(www_cname), 'parking'), false)
      OR coalesce(contains(ptr, 'parked') OR contains(ptr, 'parking'), false)
      OR coalesce(contains(ns, 'park') OR contains(ns, 'sedo') OR contains(ns, 'bodis'), false) AS is_parked,
    coalesce(date_diff('day', CAST(create_date AS DATE),
                       (SELECT CAST(max(resolved_at) AS DATE) + 1 FROM dns_answers)) < 31, false) AS is_new_domain,
    x.suffix IS NOT NULL AS ov, x.mx_status_flag AS o_flag, x.mbp AS o_mbp, x.type AS o_type, x.country AS o_country
  FROM j LEFT JOIN sx x ON x.suffix = j.mx_suffix AND x.rn = 1),
g AS (
  SELECT f.*,
    CASE WHEN ov THEN o_flag ELSE s_flag END AS mx_status_flag,
    CASE WHEN ov THEN o_mbp ELSE s_mbp END AS mbp,
    CASE WHEN ov THEN o_type ELSE s_type END AS type,
    CASE WHEN ov THEN o_country ELSE s_country END AS country,
    (mx_domain IS NOT NULL OR mail_mx_domain IS NOT NULL OR ptr IS NOT NULL) AS is_mailable
  FROM f),
h AS (
  SELECT g.*,
    NOT (coalesce(mx_status_flag IN ('Spam Trap', 'Disposable', 'Dormant', 'Parked Domain', 'Phishing',
                                     'Suspicious', 'Testing', 'Typo Domain'), false)
         OR coalesce(is_spf_block, false) OR is_parked OR is_malware OR is_phishing OR is_disposable) AS decision_flag
  FROM g),
r AS (
  SELECT h.*, row_number() OVER (PARTITION BY domain ORDER BY refresh_date DESC NULLS LAST, create_date NULLS LAST,
    ns NULLS LAST, suffix NULLS LAST, tld_country NULLS LAST, tld_manager NULLS LAST, a NULLS LAST, isp NULLS LAST,
    isp_country NULLS LAST, ptr NULLS LAST, cname NULLS LAST, mx NULLS LAST, mx_domain NULLS LAST,
    mx_suffix NULLS LAST, spf NULLS LAST, dmarc NULLS LAST, mbp NULLS LAST, type NULLS LAST, country NULLS LAST,
    wm_country NULLS LAST, wm_group NULLS LAST, mx_status_flag NULLS LAST, is_mailable NULLS LAST,
    is_disposable NULLS LAST, is_known_mbp NULLS LAST, is_phishing NULLS LAST, is_malware NULLS LAST,
    is_webmail NULLS LAST, www NULLS LAST, www_ptr NULLS LAST, www_cname NULLS LAST, mail_a NULLS LAST,
    mail_mx NULLS LAST, mail_mx_domain NULLS LAST, mail_mx_suffix NULLS LAST, mail_spf NULLS LAST,
    mail_dmarc NULLS LAST, mail_ptr NULLS LAST, top_domain_rank NULLS LAST, is_spf_block NULLS LAST,
    is_parked NULLS LAST, is_new_domain NULLS LAST, decision_flag NULLS LAST) AS rn
  FROM h)
SELECT domain, mx_status_flag, is_spf_block, is_parked, is_malware, is_phishing, is_disposable, decision_flag
FROM r WHERE rn = 1
