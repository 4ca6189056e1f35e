-- Public suffix of each row of a preceding CTE hosts(host), by a plain theta join.
psl_m AS (
  SELECT h.host,
    CASE r.kind WHEN 'exact' THEN r.rule
      WHEN 'wildcard' THEN string_split(left(h.host, length(h.host) - length(r.rule) - 1), '.')[-1] || '.' || r.rule
      ELSE substr(r.rule, strpos(r.rule, '.') + 1) END AS suffix,
    CASE WHEN r.kind = 'exception' THEN 1 ELSE 0 END AS prio
  FROM (SELECT DISTINCT host FROM hosts WHERE host IS NOT NULL AND host <> '') h JOIN suffix_rules r
    ON (r.kind <> 'wildcard' AND (h.host = r.rule OR ends_with(h.host, '.' || r.rule)))
    OR (r.kind = 'wildcard' AND ends_with(h.host, '.' || r.rule))),
psl_best AS (
  SELECT host, arg_max(suffix, prio * 1000 + len(string_split(suffix, '.'))) AS suffix FROM psl_m GROUP BY host),
psl AS (
  SELECT h.host, coalesce(b.suffix, '') AS suffix,
    CASE WHEN b.suffix IS NULL OR h.host = b.suffix THEN ''
         ELSE string_split(left(h.host, length(h.host) - length(b.suffix) - 1), '.')[-1] || '.' || b.suffix
    END AS registered_domain
  FROM (SELECT DISTINCT host FROM hosts WHERE host IS NOT NULL) h LEFT JOIN psl_best b ON b.host = h.host)
