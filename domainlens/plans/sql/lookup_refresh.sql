WITH
-- include: _threats
SELECT 'phishing_domains' AS table_name, count(*) AS row_count FROM tl WHERE list_name = 'phishing'
UNION ALL SELECT 'malware_domains', count(*) FROM tl WHERE list_name = 'malware'
UNION ALL SELECT 'mx_status', count(*) FROM mx_status
UNION ALL SELECT 'webmail', count(*) FROM webmail
UNION ALL SELECT 'mx_suffix', count(*) FROM mx_suffix
UNION ALL SELECT 'asn_ip4', count(*) FROM asn_ip4
UNION ALL SELECT 'tld_lookup', count(*) FROM tld_lookup
UNION ALL SELECT 'top_1m', count(*) FROM top_domains
UNION ALL SELECT 'create_date', count(DISTINCT domain) FROM creation_dates
