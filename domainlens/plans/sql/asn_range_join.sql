-- needs: _latest
, a AS (SELECT qname, records[1] AS x FROM latest WHERE rtype = 'A' AND status = 'ok'),
d AS (SELECT r.domain,
  CAST(split_part(a.x, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(a.x, '.', 2) AS BIGINT) * 65536
  + CAST(split_part(a.x, '.', 3) AS BIGINT) * 256 + CAST(split_part(a.x, '.', 4) AS BIGINT) AS ip_int
  FROM resolved r LEFT JOIN a ON a.qname = r.domain)
SELECT d.domain, d.ip_int, s.isp, s.isp_country
FROM d LEFT JOIN asn_ip4 s ON d.ip_int BETWEEN s.start_int AND s.end_int
