-- Lowest-pos exchanger host per qname with an ok MX lookup: mxh(qname, host).
mxh AS (
  SELECT qname, regexp_replace(lower(regexp_extract(records[1], '^\S*\s+(.*)$', 1)), '\.+$', '') AS host
  FROM latest WHERE rtype = 'MX' AND status = 'ok')
