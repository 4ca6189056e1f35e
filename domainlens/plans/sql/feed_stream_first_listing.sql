WITH n AS (
  SELECT feed_date, lower(regexp_replace(regexp_replace(domain, '\.+$', ''), '[^a-zA-Z0-9.\-]', '', 'g')) AS name
  FROM domain_feed)
SELECT name, min(feed_date) AS first_seen, count(*) AS listings
FROM n WHERE name IS NOT NULL AND name <> '' GROUP BY name
