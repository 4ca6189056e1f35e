-- needs: _latest
, c AS (SELECT qname, records FROM latest WHERE rtype = 'CNAME' AND status = 'ok')
SELECT r.domain,
       lower(coalesce(array_to_string(list_transform(c.records, lambda x: regexp_replace(x, '\.+$', '')), ', '), 'None')) AS cname
FROM resolved r LEFT JOIN c ON c.qname = r.domain
