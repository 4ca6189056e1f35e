WITH c AS (SELECT DISTINCT lower(trim(email)) AS contact FROM domain_feed WHERE trim(email) <> ''),
m AS (SELECT contact, CASE WHEN regexp_full_match(contact, '[^@ ]+@[^@ ]+') THEN regexp_replace(split_part(contact, '@', 2), '\.+$', '') END AS mail_domain FROM c),
a AS (SELECT * FROM dns_answers UNION ALL BY NAME SELECT * FROM dns_rechecks),
x AS (
  SELECT qname, coalesce(bool_or(status = 'ok' AND regexp_replace(split_part(rdata, ' ', 2), '\.+$', '') <> ''), false) AS takes_mail
  FROM a WHERE rtype = 'MX' AND resolved_at = (SELECT max(resolved_at) FROM a b WHERE b.qname = a.qname AND b.rtype = 'MX') GROUP BY qname)
SELECT contact, mail_domain, takes_mail,
  mail_domain IS NOT NULL AND mail_domain IN (SELECT domain FROM webmail WHERE is_webmail) AS is_webmail,
  mail_domain IS NOT NULL AND mail_domain IN (
    SELECT regexp_replace(split_part(lower(full_domain), '/', 1), '\.+$', '') FROM threat_hosts WHERE full_domain IS NOT NULL) AS is_threat
FROM m LEFT JOIN x ON x.qname = mail_domain
