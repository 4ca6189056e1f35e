-- needs: _latest
,
-- include: _flags
,
dn AS (
  SELECT fl.domain,
    coalesce(st.parked, false)
    OR coalesce(len(list_filter(wc.records, lambda x: contains(lower(x), 'parking'))) > 0, false)
    OR coalesce(contains(fl.ptr, 'parked') OR contains(fl.ptr, 'parking'), false)
    OR coalesce(len(list_filter(nsr.records, lambda x: contains(x, 'park') OR contains(x, 'sedo')
                                                       OR contains(x, 'bodis'))) > 0, false) AS is_parked
  FROM fl LEFT JOIN st ON st.mx_domain = fl.mx_domain LEFT JOIN wc ON wc.qname = 'www.' || fl.domain
  LEFT JOIN nsr ON nsr.qname = fl.domain),
pg AS (
  SELECT domain, coalesce(body, '') AS b FROM http_responses WHERE error_kind IS NULL
  QUALIFY row_number() OVER (PARTITION BY domain ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT domain, is_parked AS dns_parked,
       contains(b, 'The domain name ' || domain || ' is for sale') OR contains(b, 'window.park')
       OR contains(b, domain || ' domain name is for sale. Inquire now.')
       OR contains(b, 'This domain ' || domain || ' may be for sale!')
       OR contains(b, 'domain for sale') OR contains(b, 'domain parking') AS page_parked
FROM dn JOIN pg USING (domain)
