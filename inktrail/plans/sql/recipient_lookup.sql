-- uses: answers
SELECT envelope_id,
       CASE WHEN answers.envelope_id IS NULL THEN 'unknown'
            WHEN doc IS NULL THEN 'failed' ELSE 'found' END AS outcome,
       len(json_extract(doc, '$.signers[*]'))::INT AS signers,
       len(json_extract(doc, '$.carbonCopies[*]'))::INT AS carbon_copies,
       len(json_extract(doc, '$.certifiedDeliveries[*]'))::INT AS certified_deliveries,
       len(json_extract(doc, '$.agents[*]'))::INT AS agents,
       CASE WHEN doc IS NOT NULL THEN recipients END AS recipients
FROM (SELECT DISTINCT envelope_id FROM lookup_requests WHERE envelope_id IS NOT NULL)
LEFT JOIN answers USING (envelope_id)
