WITH p AS (SELECT domain, fetched_at, coalesce(body, '') AS b FROM http_responses WHERE error_kind IS NULL)
SELECT CAST(fetched_at AS DATE) AS fetch_date,
  CASE WHEN contains(b, 'The domain name ' || domain || ' is for sale') THEN 'Parked1'
       WHEN contains(b, 'window.park') THEN 'Parked2'
       WHEN contains(b, domain || ' domain name is for sale. Inquire now.') THEN 'Parked3'
       WHEN contains(b, 'This domain ' || domain || ' may be for sale!') THEN 'Parked4'
       WHEN contains(b, 'domain for sale') OR contains(b, 'domain parking') THEN 'Parked5'
       ELSE 'Not Parked' END AS parked,
  count(*) AS pages
FROM p GROUP BY ALL
