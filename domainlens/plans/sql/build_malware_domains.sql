WITH hosts AS (
  SELECT regexp_replace(split_part(lower(full_domain), '/', 1), '\.+$', '') AS host
  FROM threat_hosts WHERE list_name = 'malware'),
-- include: _psl
SELECT DISTINCT registered_domain AS domain, true AS is_malware FROM psl
WHERE registered_domain <> ''
  AND registered_domain IN (SELECT full_domain FROM threat_hosts WHERE list_name = 'malware')
