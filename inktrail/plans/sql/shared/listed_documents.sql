-- The documents of the listings that did not fail.
-- uses: followed_pages
SELECT listing_id, page_no, (generate_subscripts(documents, 1) - 1)::INT AS pos,
       unnest(documents)::VARCHAR AS payload
FROM followed_pages
WHERE listing_id NOT IN (SELECT listing_id FROM followed_pages WHERE page_no IS NULL)
