-- needs: _latest
, m AS (SELECT qname FROM latest WHERE rtype = 'MX' AND status = 'ok'),
t AS (SELECT qname, list_filter(records, lambda x: contains(lower(x), 'dmarc')) AS hits
      FROM latest WHERE rtype = 'TXT' AND status = 'ok'),
d AS (SELECT r.domain,
  CASE WHEN m.qname IS NOT NULL AND len(t.hits) > 0
       THEN regexp_replace(regexp_replace(t.hits[-1], '^"+', ''), '"+$', '') ELSE 'None' END AS dmarc
  FROM resolved r LEFT JOIN m ON m.qname = r.domain LEFT JOIN t ON t.qname = '_dmarc.' || r.domain),
p AS (SELECT domain, dmarc,
  list_filter(list_transform(string_split(dmarc, ';'), lambda x: [lower(trim(split_part(x, '=', 1))),
        CASE WHEN strpos(x, '=') > 0 THEN lower(trim(substr(x, strpos(x, '=') + 1))) ELSE '' END]),
      lambda y: y[1] = 'p') AS tags
  FROM d)
SELECT CASE WHEN dmarc = 'None' THEN 'missing' WHEN len(tags) = 0 THEN 'invalid' ELSE tags[1][2] END AS policy,
       count(*) AS domains
FROM p GROUP BY 1
