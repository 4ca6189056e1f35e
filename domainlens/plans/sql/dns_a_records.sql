-- needs: _latest
, a AS (SELECT qname, records FROM latest WHERE rtype = 'A' AND status = 'ok')
SELECT r.domain, coalesce(array_to_string(a.records, ', '), 'None') AS a,
       CAST(split_part(a.records[1], '.', 1) AS BIGINT) * 16777216 + CAST(split_part(a.records[1], '.', 2) AS BIGINT) * 65536
       + CAST(split_part(a.records[1], '.', 3) AS BIGINT) * 256 + CAST(split_part(a.records[1], '.', 4) AS BIGINT) AS ip_int
FROM resolved r LEFT JOIN a ON a.qname = r.domain
