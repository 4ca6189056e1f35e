-- needs: _latest
, m AS (SELECT qname, records FROM latest WHERE rtype = 'MX' AND status = 'ok')
SELECT r.domain,
  coalesce(lower(rtrim(array_to_string(list_transform(m.records,
      lambda x: regexp_replace(regexp_replace(x, '^(\S*) ', '\1: '), '\.+$', '')), ', '), ', ')), 'None') AS mx
FROM resolved r LEFT JOIN m ON m.qname = r.domain
