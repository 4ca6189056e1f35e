WITH n AS (
  SELECT feed_date, lower(regexp_replace(regexp_replace(domain, '\.+$', ''), '[^a-zA-Z0-9.\-]', '', 'g')) AS name
  FROM domain_feed)
SELECT feed_date, count(*) AS row_count, count(DISTINCT name) FILTER (WHERE name <> '') AS names
FROM n GROUP BY feed_date
