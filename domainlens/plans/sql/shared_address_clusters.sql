WITH n AS (
  SELECT feed_date, trim(ip, ' ') AS ip,
         lower(regexp_replace(regexp_replace(domain, '\.+$', ''), '[^a-zA-Z0-9.\-]', '', 'g')) AS name
  FROM domain_feed WHERE ip IS NOT NULL)
SELECT ip, count(DISTINCT name) AS names, count(*) AS row_count,
       min(feed_date) AS first_seen, max(feed_date) AS last_seen
FROM n WHERE name IS NOT NULL AND name <> ''
GROUP BY ip HAVING count(DISTINCT name) >= 2
