-- needs: _latest
, n AS (SELECT qname, records FROM latest WHERE rtype = 'NS' AND status = 'ok')
SELECT r.domain,
       coalesce(array_to_string(list_transform(n.records, lambda x: regexp_replace(x, '\.+$', '')), ', '), 'No Result') AS ns
FROM resolved r LEFT JOIN n ON n.qname = r.domain
