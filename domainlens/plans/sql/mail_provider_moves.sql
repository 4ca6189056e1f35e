WITH a AS (SELECT * FROM dns_answers UNION ALL SELECT * FROM dns_rechecks),
f AS (SELECT qname, resolved_at, first(rdata ORDER BY pos NULLS LAST, rdata) AS rdata
      FROM a WHERE rtype = 'MX' AND status = 'ok' AND rdata IS NOT NULL GROUP BY qname, resolved_at),
t AS (SELECT qname, resolved_at, regexp_replace(lower(regexp_extract(rdata, '^\S*\s+(.*)$', 1)), '\.+$', '') AS host,
             row_number() OVER (PARTITION BY qname ORDER BY resolved_at DESC) AS age FROM f),
hosts AS (SELECT host FROM t WHERE age <= 2),
-- include: _psl
SELECT n.qname AS domain, po.registered_domain AS old_provider, pn.registered_domain AS new_provider,
       o.resolved_at AS old_seen_at, n.resolved_at AS new_seen_at
FROM t n JOIN t o ON o.qname = n.qname AND n.age = 1 AND o.age = 2
JOIN psl po ON po.host = o.host JOIN psl pn ON pn.host = n.host
WHERE po.registered_domain <> pn.registered_domain AND n.qname IN (SELECT qname FROM a WHERE rtype = 'NS')
