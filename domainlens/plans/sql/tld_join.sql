-- needs: _latest
SELECT r.domain, string_split(r.domain, '.')[-1] AS suffix, t.tld_country, t.tld_manager
FROM resolved r LEFT JOIN tld_lookup t ON t.tld1 = string_split(r.domain, '.')[-1]
