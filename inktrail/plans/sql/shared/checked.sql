-- The envelope stage, and the choice of each document's recipients.
-- uses: deliveries, answers
WITH judged AS (
    SELECT *,
           CASE WHEN json_type(doc, '$.envelopeId') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                THEN doc ->> 'envelopeId' END AS envelope_id,
           doc ->> 'status' AS status,
           envelope_id IS NOT NULL
           AND coalesce(json_type(doc, '$.sender'), 'OBJECT') = 'OBJECT'
           AND [] = list_filter(
               json_extract(doc, ['createdDateTime', 'sentDateTime', 'deliveredDateTime',
                                  'completedDateTime', 'voidedDateTime']),
               lambda t: json_type(t) <> 'VARCHAR'
                         AND t::VARCHAR NOT IN ('null', 'false', '0', '0.0', '[]', '{}')
           ) AS accepted,
           coalesce(json_extract(doc, 'recipients')::VARCHAR, 'null')
               IN ('null', 'false', '0', '0.0', '[]', '{}', '""') AS lacks_recipients
    FROM deliveries
)
SELECT judged.*,
       CASE WHEN lacks_recipients THEN answers.doc
            ELSE json_extract(judged.doc, 'recipients') END AS people,
       list_concat(json_extract(people, '$.signers[*]'), json_extract(people, '$.carbonCopies[*]'),
                   json_extract(people, '$.certifiedDeliveries[*]'),
                   json_extract(people, '$.agents[*]')) AS elements
FROM judged LEFT JOIN answers USING (envelope_id)
