WITH n AS (
  SELECT feed_date, domain,
         lower(regexp_replace(regexp_replace(domain, '\.+$', ''), '[^a-zA-Z0-9.\-]', '', 'g')) AS name
  FROM domain_feed)
SELECT feed_date, domain, name,
       CASE WHEN domain IS NULL THEN 'null_domain' WHEN name = '' THEN 'empty_name' END IS NULL AS passed,
       CASE WHEN domain IS NULL THEN 'null_domain' WHEN name = '' THEN 'empty_name' END AS reason
FROM n
