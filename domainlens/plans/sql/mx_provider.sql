-- needs: _latest
,
-- include: _mxhost
, hosts AS (SELECT host FROM mxh),
-- include: _psl
SELECT r.domain,
  CASE WHEN m.host IS NULL THEN NULL WHEN m.host = '' THEN '' ELSE p.registered_domain END AS mx_domain,
  CASE WHEN m.host IS NULL THEN NULL WHEN m.host = '' THEN '' ELSE p.suffix END AS mx_suffix
FROM resolved r LEFT JOIN mxh m ON m.qname = r.domain LEFT JOIN psl p ON p.host = m.host
