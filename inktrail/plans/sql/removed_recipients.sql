-- uses: retained
WITH judged AS (
    SELECT envelope_id,
           list_filter(list_concat(json_extract(doc, '$.recipients.signers[*]'),
                                   json_extract(doc, '$.recipients.carbonCopies[*]'),
                                   json_extract(doc, '$.recipients.certifiedDeliveries[*]'),
                                   json_extract(doc, '$.recipients.agents[*]')),
                       lambda e: json_type(e) = 'OBJECT') AS listed
    FROM retained WHERE len(json_keys(doc, '$.recipients')) > 0
)
SELECT id, envelope_id, recipient_id, email, status, len(listed)::INT AS current_recipients
FROM recipients JOIN judged USING (envelope_id)
WHERE [] = list_filter(listed, lambda e: (e ->> 'recipientId') IS NOT DISTINCT FROM recipient_id)
