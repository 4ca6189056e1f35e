-- needs: _latest
,
-- include: _threats
, fa AS (SELECT r.domain, l.records[1] AS address FROM resolved r
         JOIN latest l ON l.qname = r.domain AND l.rtype = 'A' AND l.status = 'ok'),
ls AS (SELECT DISTINCT domain FROM tl)
SELECT a.domain, b.domain AS listed_neighbor, a.address
FROM fa a JOIN fa b ON a.address = b.address AND a.domain <> b.domain
WHERE b.domain IN (SELECT domain FROM ls) AND a.domain NOT IN (SELECT domain FROM ls)
