-- needs: _latest
SELECT r.domain, t.top_domain_rank FROM resolved r LEFT JOIN top_domains t ON t.domain = r.domain
