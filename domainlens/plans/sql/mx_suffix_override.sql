-- needs: _latest
,
-- include: _mxhost
, hosts AS (SELECT host FROM mxh),
-- include: _psl
, d AS (SELECT r.domain,
          CASE WHEN m.host IS NULL THEN NULL WHEN m.host = '' THEN '' ELSE p.registered_domain END AS mx_domain,
          CASE WHEN m.host IS NULL THEN NULL WHEN m.host = '' THEN '' ELSE p.suffix END AS mx_suffix
        FROM resolved r LEFT JOIN mxh m ON m.qname = r.domain LEFT JOIN psl p ON p.host = m.host),
st AS (SELECT *, row_number() OVER (PARTITION BY mx_domain ORDER BY mx_status_flag NULLS LAST, mbp NULLS LAST,
                                    type NULLS LAST, country NULLS LAST) AS rn FROM mx_status),
sf AS (SELECT *, row_number() OVER (PARTITION BY suffix ORDER BY mx_status_flag NULLS LAST, mbp NULLS LAST,
                                    type NULLS LAST, country NULLS LAST) AS rn FROM mx_suffix)
SELECT d.domain, d.mx_suffix,
  CASE WHEN sf.suffix IS NOT NULL THEN sf.mx_status_flag ELSE st.mx_status_flag END AS mx_status_flag,
  CASE WHEN sf.suffix IS NOT NULL THEN sf.mbp ELSE st.mbp END AS mbp,
  CASE WHEN sf.suffix IS NOT NULL THEN sf.type ELSE st.type END AS type,
  CASE WHEN sf.suffix IS NOT NULL THEN sf.country ELSE st.country END AS country
FROM d LEFT JOIN st ON st.mx_domain = d.mx_domain AND st.rn = 1
LEFT JOIN sf ON sf.suffix = d.mx_suffix AND sf.rn = 1
