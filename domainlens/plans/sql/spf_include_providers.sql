-- needs: _latest
, m AS (SELECT qname FROM latest WHERE rtype = 'MX' AND status = 'ok'),
t AS (SELECT qname, list_filter(records, lambda x: contains(lower(x), 'spf')) AS hits
      FROM latest WHERE rtype = 'TXT' AND status = 'ok'),
s AS (SELECT r.domain, t.hits[-1] AS spf FROM resolved r JOIN m ON m.qname = r.domain
      JOIN t ON t.qname = r.domain WHERE len(t.hits) > 0),
terms AS (SELECT domain, unnest(string_split(replace(spf, '"', ''), ' ')) AS term FROM s)
SELECT lower(regexp_extract(term, '(?i)^[+\-~?]?include:(.+)$', 1)) AS target, count(DISTINCT domain) AS domains
FROM terms WHERE regexp_matches(term, '(?i)^[+\-~?]?include:(.+)$') GROUP BY 1
