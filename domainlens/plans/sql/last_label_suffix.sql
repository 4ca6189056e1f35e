WITH hosts AS (SELECT DISTINCT lower(regexp_replace(regexp_replace(domain, '\.+$', ''), '[^a-zA-Z0-9.\-]', '', 'g')) AS host FROM domain_feed),
-- include: _psl
SELECT host AS name, string_split(suffix, '.')[-1] AS suffix FROM psl WHERE host <> ''
