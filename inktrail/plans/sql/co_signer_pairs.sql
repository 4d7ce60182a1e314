-- uses: addressed
WITH signatures AS (
    SELECT envelope_id, address, count(*) OVER (PARTITION BY address) AS signed
    FROM addressed WHERE signed_at IS NOT NULL GROUP BY 1, 2
)
SELECT a.address AS address_a, b.address AS address_b, count(*) AS together,
       a.signed AS signed_a, b.signed AS signed_b,
       count(*) / (a.signed + b.signed - count(*)) AS jaccard
FROM signatures AS a JOIN signatures AS b ON a.envelope_id = b.envelope_id AND a.address < b.address
GROUP BY a.address, b.address, a.signed, b.signed HAVING count(*) >= 2
