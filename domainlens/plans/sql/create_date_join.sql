-- needs: _latest
SELECT r.domain, CAST(min(c.create_date) AS TIMESTAMP) AS create_date
FROM resolved r LEFT JOIN creation_dates c ON c.domain = r.domain GROUP BY r.domain
