-- needs: _latest
, c AS (SELECT r.domain, CAST(min(c.create_date) AS TIMESTAMP) AS create_date
        FROM resolved r LEFT JOIN creation_dates c ON c.domain = r.domain GROUP BY r.domain)
SELECT domain, create_date,
       coalesce(date_diff('day', CAST(create_date AS DATE), (SELECT CAST(max(resolved_at) AS DATE) + 1 FROM dns_answers)) < 31, false) AS is_new_domain
FROM c
