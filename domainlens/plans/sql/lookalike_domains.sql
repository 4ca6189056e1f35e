WITH n AS (
  SELECT lower(regexp_replace(regexp_replace(domain, '\.+$', ''), '[^a-zA-Z0-9.\-]', '', 'g')) AS name, min(feed_date) AS first_listed
  FROM domain_feed GROUP BY 1),
p AS (SELECT lower(domain) AS popular, min(top_domain_rank) AS top_domain_rank FROM top_domains GROUP BY 1)
SELECT name, popular, CAST(levenshtein(name, popular) AS INT) AS edits, top_domain_rank, first_listed
FROM n JOIN p ON abs(length(name) - length(popular)) <= 2 AND levenshtein(name, popular) BETWEEN 1 AND 2
WHERE name <> '' AND name NOT IN (SELECT popular FROM p)
