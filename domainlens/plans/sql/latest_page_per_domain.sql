WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY domain ORDER BY fetched_at DESC, fetch_id DESC) AS rn,
         count(*) OVER (PARTITION BY domain) AS fetches
  FROM http_responses)
SELECT domain, fetch_id, fetched_at, status_code, error_kind, fetches FROM r WHERE rn = 1
