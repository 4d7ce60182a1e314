-- uses: addressed
WITH marked AS (
    SELECT *, coalesce(signed_at > lag(signed_at) OVER (PARTITION BY address ORDER BY signed_at)
                                   + INTERVAL 30 MINUTE, true) AS is_first
    FROM addressed WHERE signed_at IS NOT NULL
)
SELECT address, session_no, min(signed_at) AS started_at, max(signed_at) AS ended_at,
       count(*) AS signatures, count(DISTINCT envelope_id) AS envelope_count
FROM (SELECT *,
             (sum(is_first::INT) OVER (PARTITION BY address ORDER BY signed_at))::INT AS session_no
      FROM marked)
GROUP BY 1, 2
