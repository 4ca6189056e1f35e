WITH f AS (
  SELECT lower(trim(email)) AS contact, feed_date,
         lower(regexp_replace(regexp_replace(domain, '\.+$', ''), '[^a-zA-Z0-9.\-]', '', 'g')) AS name
  FROM domain_feed)
SELECT contact, count(DISTINCT name) AS domains,
       count(DISTINCT name) FILTER (name IN (
         SELECT regexp_replace(split_part(lower(full_domain), '/', 1), '\.+$', '') FROM threat_hosts WHERE full_domain IS NOT NULL)) AS threat_domains,
       min(feed_date)::DATE AS first_listed, max(feed_date)::DATE AS last_listed
FROM f WHERE contact <> '' AND name <> '' GROUP BY contact
