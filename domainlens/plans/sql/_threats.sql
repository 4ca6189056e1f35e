-- Threat lookups as CTE tl(list_name, domain); needs nothing before it.
th AS (
  SELECT list_name, full_domain, regexp_replace(split_part(lower(full_domain), '/', 1), '\.+$', '') AS host
  FROM threat_hosts),
hosts AS (SELECT host FROM th),
-- include: _psl
, tl AS (
  SELECT DISTINCT th.list_name, p.registered_domain AS domain FROM th JOIN psl p ON p.host = th.host
  WHERE p.registered_domain <> ''
    AND EXISTS (SELECT 1 FROM threat_hosts t WHERE t.list_name = th.list_name AND t.full_domain = p.registered_domain))
