SELECT feed_date, count(*) AS row_count FROM domain_feed GROUP BY feed_date
