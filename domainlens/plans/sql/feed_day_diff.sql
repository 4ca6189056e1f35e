WITH days AS (SELECT DISTINCT feed_date FROM domain_feed ORDER BY feed_date DESC LIMIT 2),
d2 AS (SELECT max(feed_date) AS d FROM days), d1 AS (SELECT min(feed_date) AS d FROM days),
n AS (
  SELECT feed_date, ns, ip,
         lower(regexp_replace(regexp_replace(domain, '\.+$', ''), '[^a-zA-Z0-9.\-]', '', 'g')) AS name
  FROM domain_feed WHERE feed_date IN (SELECT feed_date FROM days)),
v AS (SELECT DISTINCT name, feed_date, ns, ip FROM n WHERE name IS NOT NULL AND name <> ''),
a AS (SELECT DISTINCT name, ns, ip FROM v WHERE feed_date = (SELECT d FROM d1)),
b AS (SELECT DISTINCT name, ns, ip FROM v WHERE feed_date = (SELECT d FROM d2)),
names AS (SELECT name, bool_or(feed_date = (SELECT d FROM d1)) AS on1,
                 bool_or(feed_date = (SELECT d FROM d2)) AS on2 FROM v GROUP BY name),
diff AS (
  SELECT name FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
  UNION SELECT name FROM (SELECT * FROM b EXCEPT SELECT * FROM a))
SELECT name, CASE WHEN NOT on1 THEN 'added' WHEN NOT on2 THEN 'removed' ELSE 'changed' END AS change
FROM names WHERE NOT on1 OR NOT on2 OR name IN (SELECT name FROM diff)
