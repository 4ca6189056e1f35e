-- needs: _latest
,
-- include: _mxhost
, hosts AS (SELECT host FROM mxh),
-- include: _psl
, d AS (SELECT r.domain,
          CASE WHEN m.host IS NULL THEN NULL WHEN m.host = '' THEN '' ELSE p.registered_domain END AS mx_domain
        FROM resolved r LEFT JOIN mxh m ON m.qname = r.domain LEFT JOIN psl p ON p.host = m.host)
SELECT d.domain, d.mx_domain, s.mbp, s.type, s.country, s.mx_status_flag,
       coalesce(s.is_mailable, false) AS is_mailable, coalesce(s.is_disposable, false) AS is_disposable,
       coalesce(s.is_known_mbp, false) AS is_known_mbp
FROM d LEFT JOIN mx_status s ON s.mx_domain = d.mx_domain
