-- needs: _latest
SELECT r.domain, w.wm_country, w.wm_group, coalesce(w.is_webmail, false) AS is_webmail
FROM resolved r LEFT JOIN webmail w ON w.domain = r.domain
