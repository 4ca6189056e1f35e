-- needs: _latest
, n AS (SELECT qname, unnest(records) AS rec FROM latest WHERE rtype = 'NS' AND status = 'ok'),
hosts AS (SELECT regexp_replace(lower(rec), '\.+$', '') AS host FROM n),
-- include: _psl
, d AS (SELECT DISTINCT r.domain, coalesce(p.registered_domain, '') AS provider
        FROM resolved r JOIN n ON n.qname = r.domain
        LEFT JOIN psl p ON p.host = regexp_replace(lower(n.rec), '\.+$', ''))
SELECT provider, count(*) AS domains FROM d GROUP BY provider
