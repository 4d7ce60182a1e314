-- Each landed response: whether it is good, its declared total and its documents.
SELECT page_no, listing_id, start_position, total, documents,
       coalesce(http_status = 200 AND json_type(page) = 'OBJECT' AND total IS NOT NULL
                AND coalesce(json_type(page, '$.envelopes'), 'ARRAY') = 'ARRAY', false) AS is_good
FROM (SELECT *,
             CASE WHEN json_type(page, '$.totalSetSize') IS NULL THEN 0
                  WHEN regexp_full_match(json_extract(page, '$.totalSetSize')::VARCHAR,
                                         '" *[+-]?\d+ *"|-?\d+(\.0)?')
                  THEN try_cast(trim(page ->> 'totalSetSize') AS BIGINT) END AS total,
             json_extract(page, '$.envelopes[*]') AS documents
      FROM (SELECT *, try_cast(body AS JSON) AS page FROM listing_pages))
