-- needs: _latest
,
-- include: _flags
SELECT fl.domain,
  coalesce(st.parked, false)
  OR coalesce(len(list_filter(wc.records, lambda x: contains(lower(x), 'parking'))) > 0, false)
  OR coalesce(contains(fl.ptr, 'parked') OR contains(fl.ptr, 'parking'), false)
  OR coalesce(len(list_filter(nsr.records, lambda x: contains(x, 'park') OR contains(x, 'sedo')
                                                     OR contains(x, 'bodis'))) > 0, false) AS is_parked
FROM fl LEFT JOIN st ON st.mx_domain = fl.mx_domain LEFT JOIN wc ON wc.qname = 'www.' || fl.domain
LEFT JOIN nsr ON nsr.qname = fl.domain
