WITH n AS (
  SELECT *, lower(regexp_replace(regexp_replace(domain, '\.+$', ''), '[^a-zA-Z0-9.\-]', '', 'g')) AS name
  FROM domain_feed),
v AS (SELECT * FROM n WHERE name IS NOT NULL AND name <> ''),
r AS (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY feed_date DESC,
      ns ASC NULLS LAST, ip ASC NULLS LAST, country_dm ASC NULLS LAST, web_server ASC NULLS LAST,
      email ASC NULLS LAST, alexa_rank ASC NULLS LAST, phone ASC NULLS LAST, domain ASC NULLS LAST) AS rn,
    min(feed_date) OVER (PARTITION BY name) AS first_seen,
    max(feed_date) OVER (PARTITION BY name) AS last_seen,
    count(*) OVER (PARTITION BY name) AS listings
  FROM v)
SELECT name, domain, ns, ip, country_dm, web_server, email, alexa_rank, phone, first_seen, last_seen, listings
FROM r WHERE rn = 1
