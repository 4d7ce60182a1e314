-- The offsets that each listing needs, one after the other. A null page_no is a failure.
-- uses: responses
WITH RECURSIVE pages AS (
    SELECT * FROM responses WHERE is_good
    QUALIFY row_number() OVER (PARTITION BY listing_id, start_position ORDER BY page_no) = 1
), walk AS (
    SELECT DISTINCT listing_id, 0 AS start_position FROM responses
    UNION ALL
    SELECT listing_id, start_position + 100
    FROM walk JOIN pages USING (listing_id, start_position)
    WHERE start_position + 100 < total
)
SELECT * FROM walk LEFT JOIN pages USING (listing_id, start_position)
