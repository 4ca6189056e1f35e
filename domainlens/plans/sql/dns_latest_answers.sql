-- needs: _latest
SELECT qname, rtype, resolved_at, status, records FROM latest
