WITH n AS (
  SELECT feed_date, lower(regexp_replace(regexp_replace(domain, '\.+$', ''), '[^a-zA-Z0-9.\-]', '', 'g')) AS name
  FROM domain_feed),
f AS (SELECT name, min(feed_date) AS feed_date FROM n WHERE name IS NOT NULL AND name <> '' GROUP BY name)
SELECT feed_date, string_split(name, '.')[-1] AS tld, count(*) AS new_names FROM f GROUP BY ALL
