-- uses: listed_documents
SELECT listing_id, page_no, pos, payload ->> '$.envelopeId' AS envelope_id, payload
FROM listed_documents
