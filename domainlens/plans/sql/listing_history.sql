WITH n AS (
  SELECT feed_date, ns, ip,
         lower(regexp_replace(regexp_replace(domain, '\.+$', ''), '[^a-zA-Z0-9.\-]', '', 'g')) AS name
  FROM domain_feed),
d AS (
  SELECT name, feed_date, ns, ip, row_number() OVER (PARTITION BY name, feed_date
           ORDER BY ns ASC NULLS LAST, ip ASC NULLS LAST) AS rn
  FROM n WHERE name IS NOT NULL AND name <> ''),
v AS (SELECT name, feed_date, ns, ip FROM d WHERE rn = 1),
s AS (
  SELECT *, lag(feed_date) OVER w AS pd, lag(ns) OVER w AS pns, lag(ip) OVER w AS pip
  FROM v WINDOW w AS (PARTITION BY name ORDER BY feed_date)),
st AS (SELECT name, feed_date, ns, ip FROM s
       WHERE pd IS NULL OR pns IS DISTINCT FROM ns OR pip IS DISTINCT FROM ip)
SELECT name, feed_date AS valid_from,
       lead(feed_date) OVER (PARTITION BY name ORDER BY feed_date) AS valid_to, ns, ip,
       lead(feed_date) OVER (PARTITION BY name ORDER BY feed_date) IS NULL AS is_current
FROM st
