-- needs: _latest
,
-- include: _profile
SELECT domain, ns, suffix, a, ip_int, ptr, cname, mx, mx_domain, mx_suffix, spf, dmarc, www, www_ptr, www_cname,
       mail_a, mail_mx, mail_mx_domain, mail_mx_suffix, mail_spf, mail_dmarc, mail_ptr, refresh_date
FROM prof
