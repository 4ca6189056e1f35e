WITH n AS (
  SELECT DISTINCT feed_date,
         lower(regexp_replace(regexp_replace(domain, '\.+$', ''), '[^a-zA-Z0-9.\-]', '', 'g')) AS name
  FROM domain_feed),
r AS (SELECT DISTINCT qname AS name FROM dns_answers WHERE rtype = 'NS'),
c AS (SELECT DISTINCT domain AS name FROM http_responses)
SELECT feed_date, count(*) AS names,
       count(*) FILTER (WHERE name IN (SELECT name FROM r)) AS resolved,
       count(*) FILTER (WHERE name IN (SELECT name FROM c)) AS crawled
FROM n WHERE name IS NOT NULL AND name <> '' GROUP BY feed_date
