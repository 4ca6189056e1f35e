-- needs: _latest
, m AS (SELECT qname FROM latest WHERE rtype = 'MX' AND status = 'ok'),
t AS (SELECT qname, records FROM latest WHERE rtype = 'TXT' AND status = 'ok')
SELECT r.domain, CASE WHEN m.qname IS NOT NULL AND t.qname IS NOT NULL THEN t.records[-1] ELSE 'None' END AS bimi
FROM resolved r LEFT JOIN m ON m.qname = r.domain LEFT JOIN t ON t.qname = 'default._bimi.' || r.domain
