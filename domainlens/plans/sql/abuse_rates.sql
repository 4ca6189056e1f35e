WITH n AS (
  SELECT DISTINCT lower(regexp_replace(regexp_replace(domain, '\.+$', ''), '[^a-zA-Z0-9.\-]', '', 'g')) AS name, ns, ip FROM domain_feed),
h AS (SELECT DISTINCT regexp_replace(split_part(lower(full_domain), '/', 1), '\.+$', '') AS host FROM threat_hosts),
b AS (SELECT name FROM (SELECT DISTINCT name FROM n WHERE name <> '') d
      WHERE EXISTS (SELECT 1 FROM h WHERE host = d.name OR ends_with(host, '.' || d.name))),
i AS (
  SELECT name, CAST(p[1] AS BIGINT) * 16777216 + CAST(p[2] AS BIGINT) * 65536 + CAST(p[3] AS BIGINT) * 256 + CAST(p[4] AS BIGINT) AS x
  FROM (SELECT name, string_split(ip, '.') AS p FROM n WHERE regexp_full_match(ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}'))),
g AS (
  SELECT 'tld' AS kind, split_part(name, '.', -1) AS group_name, name FROM n
  UNION SELECT 'name_server', lower(regexp_replace(trim(s), '\.+$', '')), name FROM (SELECT name, unnest(string_split(ns, ',')) AS s FROM n)
  UNION SELECT 'network', isp, name FROM i JOIN asn_ip4 a ON i.x BETWEEN a.start_int AND a.end_int)
SELECT kind, group_name, count(*) AS domains, count(b.name) AS bad_domains, count(b.name) / count(*) AS bad_share
FROM g LEFT JOIN b ON b.name = g.name WHERE g.name <> '' AND group_name <> '' GROUP BY ALL
