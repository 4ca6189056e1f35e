-- needs: _latest
, a AS (SELECT qname, records FROM latest WHERE rtype = 'A' AND status = 'ok'),
f AS (SELECT feed_date, domain, ip,
             lower(regexp_replace(regexp_replace(domain, '\.+$', ''), '[^a-zA-Z0-9.\-]', '', 'g')) AS name
      FROM domain_feed)
SELECT f.feed_date, f.domain, f.ip, f.name,
  CASE WHEN r.domain IS NULL THEN NULL ELSE coalesce(array_to_string(a.records, ', '), 'None') END AS a,
  CASE WHEN r.domain IS NULL THEN NULL ELSE
    CAST(split_part(a.records[1], '.', 1) AS BIGINT) * 16777216 + CAST(split_part(a.records[1], '.', 2) AS BIGINT) * 65536
    + CAST(split_part(a.records[1], '.', 3) AS BIGINT) * 256 + CAST(split_part(a.records[1], '.', 4) AS BIGINT) END AS ip_int
FROM f LEFT JOIN resolved r ON r.domain = f.name LEFT JOIN a ON a.qname = r.domain
