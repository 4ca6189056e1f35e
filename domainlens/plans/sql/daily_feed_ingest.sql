SELECT feed_date, domain, ns, ip, country_dm, web_server, email,
  CASE WHEN regexp_full_match(trim(alexa_rank, ' '), '[0-9]{1,9}') THEN CAST(trim(alexa_rank, ' ') AS INTEGER) END AS alexa_rank,
  phone
FROM domain_feed WHERE feed_date = (SELECT max(feed_date) FROM domain_feed)
