SELECT raw_domain,
       lower(regexp_replace(regexp_replace(raw_domain, '\.+$', ''), '[^a-zA-Z0-9.\-]', '', 'g')) AS name
FROM (SELECT DISTINCT domain AS raw_domain FROM domain_feed WHERE domain IS NOT NULL)
