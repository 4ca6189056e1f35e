-- needs: _latest
, m AS (SELECT qname FROM latest WHERE rtype = 'MX' AND status = 'ok'),
t AS (SELECT qname, list_filter(records, lambda x: contains(lower(x), 'dmarc')) AS hits
      FROM latest WHERE rtype = 'TXT' AND status = 'ok')
SELECT r.domain,
  CASE WHEN m.qname IS NOT NULL AND len(t.hits) > 0
       THEN regexp_replace(regexp_replace(t.hits[-1], '^"+', ''), '"+$', '') ELSE 'None' END AS dmarc
FROM resolved r LEFT JOIN m ON m.qname = r.domain LEFT JOIN t ON t.qname = '_dmarc.' || r.domain
