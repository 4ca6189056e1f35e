SELECT fetch_id, domain,
  CASE error_kind WHEN 'connect' THEN '102' WHEN 'connect_timeout' THEN '103' WHEN 'request' THEN '104'
                  WHEN 'http_status' THEN '105' ELSE '101' END AS status,
  CASE error_kind WHEN 'connect' THEN 'Connection error' WHEN 'connect_timeout' THEN 'Connection timeout'
                  WHEN 'request' THEN 'Request error block' WHEN 'http_status' THEN 'HTTP status error'
                  ELSE 'Other exception error' END AS title,
  error_message AS description, CAST(NULL AS VARCHAR) AS parked, CAST(NULL AS VARCHAR) AS language,
  CAST(NULL AS VARCHAR) AS translation, CAST(fetched_at AS DATE) AS refresh_date
FROM http_responses WHERE error_kind IS NOT NULL
