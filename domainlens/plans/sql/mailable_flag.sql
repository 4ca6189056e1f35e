-- needs: _latest
,
-- include: _flags
SELECT domain, (mx_domain IS NOT NULL OR mail_mx_domain IS NOT NULL OR ptr IS NOT NULL) AS is_mailable FROM fl
