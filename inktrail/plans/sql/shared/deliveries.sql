-- Every document of the feed, of the pages and of the answers that are the requested envelope.
-- doc is null unless it is a JSON object.
-- uses: listed_documents
SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload::JSON END AS doc
FROM (SELECT 'feed' AS origin, seq, 0 AS item, changed_at, fetched_at, payload FROM envelope_feed
      UNION ALL
      SELECT 'pages', page_no, pos, NULL, NULL, payload FROM listed_documents
      UNION ALL
      SELECT 'refetch', row_number() OVER (ORDER BY envelope_id), 0, NULL, NULL, payload
      FROM envelope_docs WHERE (try_cast(payload AS JSON) ->> 'envelopeId') = envelope_id)
