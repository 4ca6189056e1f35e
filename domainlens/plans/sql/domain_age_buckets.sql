WITH c AS (SELECT domain, min(create_date) AS cd FROM creation_dates GROUP BY domain),
a AS (SELECT date_diff('day', CAST(cd AS DATE), (SELECT max(feed_date) + 1 FROM domain_feed)) AS age FROM c)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 0 THEN 'future' WHEN age <= 30 THEN '0-30'
            WHEN age <= 365 THEN '31-365' WHEN age <= 1825 THEN '366-1825' ELSE 'over-1825' END AS band,
       count(*) AS domains
FROM a GROUP BY 1
