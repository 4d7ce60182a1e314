-- uses: addressed
WITH RECURSIVE aliases AS (
    SELECT DISTINCT address, nullif(lower(trim(name, ' ')), '') AS name,
           nullif(regexp_extract(address, '@([^@]*)$', 1), '') AS domain
    FROM addressed
), links AS (
    SELECT DISTINCT a.address, b.address AS other
    FROM aliases AS a JOIN aliases AS b USING (name, domain)
), reached AS (
    SELECT address, address AS other FROM aliases
    UNION
    SELECT reached.address, links.other FROM reached JOIN links ON links.address = reached.other
)
SELECT address, identity, count(*) OVER w AS address_count, (sum(own) OVER w)::BIGINT AS requests
FROM (SELECT address, min(other) AS identity FROM reached GROUP BY 1)
JOIN (SELECT address, count(*) AS own FROM addressed GROUP BY 1) USING (address)
WINDOW w AS (PARTITION BY identity)
