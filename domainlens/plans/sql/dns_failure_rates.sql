-- needs: _latest
SELECT rtype, count(*) AS lookups, count(*) FILTER (WHERE status <> 'ok') AS failed,
       CAST(count(*) FILTER (WHERE status <> 'ok') AS DOUBLE) / count(*) AS failed_share
FROM latest GROUP BY rtype
