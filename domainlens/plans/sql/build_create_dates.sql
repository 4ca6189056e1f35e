SELECT domain, CAST(min(create_date) AS TIMESTAMP) AS create_date FROM creation_dates GROUP BY domain
