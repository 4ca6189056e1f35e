-- needs: _latest
, n AS (SELECT DISTINCT lower(regexp_replace(regexp_replace(domain, '\.+$', ''), '[^a-zA-Z0-9.\-]', '', 'g')) AS d FROM domain_feed WHERE lower(regexp_replace(regexp_replace(domain, '\.+$', ''), '[^a-zA-Z0-9.\-]', '', 'g')) <> ''),
r1 AS (
  SELECT d, '' AS p, d AS qname, 'NS' AS rtype FROM n
  UNION ALL SELECT d, '', d, 'A' FROM n UNION ALL SELECT d, '', d, 'CNAME' FROM n
  UNION ALL SELECT d, '', d, 'MX' FROM n
  UNION ALL SELECT d, 'www', 'www.' || d, 'A' FROM n UNION ALL SELECT d, 'www', 'www.' || d, 'CNAME' FROM n
  UNION ALL SELECT d, 'mail', 'mail.' || d, 'A' FROM n UNION ALL SELECT d, 'mail', 'mail.' || d, 'MX' FROM n),
hit AS (SELECT r1.p, r1.qname, r1.rtype, l.records FROM r1
        JOIN latest l ON l.qname = r1.qname AND l.rtype = r1.rtype AND l.status = 'ok'),
r2 AS (
  SELECT records[1] AS qname, 'PTR' AS rtype FROM hit WHERE p = '' AND rtype = 'A'
  UNION ALL SELECT array_to_string(records, ', '), 'PTR' FROM hit WHERE p <> '' AND rtype = 'A'
  UNION ALL SELECT qname, 'TXT' FROM hit WHERE rtype = 'MX'
  UNION ALL SELECT '_dmarc.' || qname, 'TXT' FROM hit WHERE rtype = 'MX')
SELECT DISTINCT 1 AS round, qname, rtype FROM r1
UNION SELECT DISTINCT 2 AS round, qname, rtype FROM r2 WHERE qname IS NOT NULL
