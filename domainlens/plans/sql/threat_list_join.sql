-- needs: _latest
,
-- include: _threats
SELECT r.domain,
  EXISTS (SELECT 1 FROM tl WHERE tl.list_name = 'phishing' AND tl.domain = r.domain) AS is_phishing,
  EXISTS (SELECT 1 FROM tl WHERE tl.list_name = 'malware' AND tl.domain = r.domain) AS is_malware
FROM resolved r
