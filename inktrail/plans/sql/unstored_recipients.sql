-- uses: retained
WITH kinds AS (
    SELECT envelope_id, doc, unnest(json_keys(doc, '$.recipients')) AS kind FROM retained
), people AS (
    SELECT envelope_id, kind, unnest(json_extract(doc -> 'recipients' -> kind, '$[*]')) AS person
    FROM kinds
    WHERE kind NOT IN ('signers', 'carbonCopies', 'certifiedDeliveries', 'agents')
)
SELECT envelope_id, kind, person ->> 'recipientId' AS recipient_id, person ->> 'email' AS email,
       person ->> 'status' AS status
FROM people WHERE json_type(person) = 'OBJECT'
