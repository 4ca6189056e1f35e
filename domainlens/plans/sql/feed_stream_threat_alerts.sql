WITH
-- include: _threats
, f AS (SELECT feed_date, domain, lower(regexp_replace(regexp_replace(domain, '\.+$', ''), '[^a-zA-Z0-9.\-]', '', 'g')) AS name FROM domain_feed)
SELECT f.feed_date, f.domain, f.name, tl.list_name FROM f JOIN tl ON tl.domain = f.name
