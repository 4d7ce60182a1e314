-- The recipients documents that can be looked up. doc is null unless it is a JSON object.
SELECT *,
       CASE WHEN json_type(try_cast(recipients AS JSON)) = 'OBJECT' THEN recipients::JSON END AS doc
FROM recipient_docs
