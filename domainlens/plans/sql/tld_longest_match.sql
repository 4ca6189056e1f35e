WITH hosts AS (SELECT DISTINCT lower(regexp_replace(regexp_replace(domain, '\.+$', ''), '[^a-zA-Z0-9.\-]', '', 'g')) AS host FROM domain_feed),
-- include: _psl
, s AS (SELECT DISTINCT suffix FROM psl WHERE suffix <> ''),
c AS (
  SELECT s.suffix, t.tld1, t.tld_country, t.tld_manager,
    row_number() OVER (PARTITION BY s.suffix ORDER BY length(t.tld1) DESC, t.tld_country NULLS LAST,
                       t.tld_manager NULLS LAST) AS rn
  FROM s JOIN tld_lookup t ON s.suffix = t.tld1 OR ends_with(s.suffix, '.' || t.tld1))
SELECT s.suffix, c.tld1, c.tld_country, c.tld_manager FROM s LEFT JOIN c ON c.suffix = s.suffix AND c.rn = 1
