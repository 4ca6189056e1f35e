SELECT fetch_id, url, domain,
  CAST(CASE WHEN error_kind IS NULL OR error_kind = 'http_status' THEN status_code
            WHEN error_kind = 'connect' THEN 102 WHEN error_kind = 'connect_timeout' THEN 103
            WHEN error_kind = 'request' THEN 104 ELSE 101 END AS INTEGER) AS status,
  CASE WHEN (CASE WHEN error_kind IS NULL THEN body ELSE error_message END) IS NULL
         OR (CASE WHEN error_kind IS NULL THEN body ELSE error_message END) = '' THEN 'No HTML'
       ELSE (CASE WHEN error_kind IS NULL THEN body ELSE error_message END) END AS html,
  fetched_at AS date
FROM http_responses
