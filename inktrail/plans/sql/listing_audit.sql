-- uses: followed_pages
WITH landed AS (
    SELECT listing_id, count(*) AS responses, count(*) FILTER (NOT is_good) AS bad_responses
    FROM responses GROUP BY 1
), followed AS (
    SELECT listing_id, count(page_no) AS pages_read,
           coalesce(sum(len(documents)), 0)::BIGINT AS documents,
           max(total) FILTER (start_position = 0) AS declared_total,
           min(start_position) FILTER (page_no IS NULL) AS failed_offset
    FROM followed_pages GROUP BY 1
)
SELECT *, CASE WHEN failed_offset IS NOT NULL THEN 'failed'
               WHEN documents = declared_total THEN 'complete' ELSE 'mismatch' END AS outcome
FROM landed JOIN followed USING (listing_id)
