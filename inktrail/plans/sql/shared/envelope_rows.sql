-- One typed envelope row per accepted document.
-- uses: checked, times
SELECT origin, seq, item, changed_at, fetched_at, envelope_id, status,
       doc ->> 'emailSubject' AS subject,
       doc ->> '$.sender.userName' AS sender_name,
       doc ->> '$.sender.email' AS sender_email,
       created.parsed AS created_at, sent.parsed AS sent_at, delivered.parsed AS delivered_at,
       completed.parsed AS completed_at, voided.parsed AS voided_at,
       doc ->> 'voidedReason' AS void_reason,
       printf('%.2f', date_diff('microsecond', sent.parsed, completed.parsed) / 1e6 / 3600)::DOUBLE
           + 0.0 AS hours_to_sign,
       payload AS raw_json,
       TIMESTAMP '2025-07-01' AS synced_at
FROM checked
LEFT JOIN times AS created ON created.literal = json_extract(doc, 'createdDateTime')::VARCHAR
LEFT JOIN times AS sent ON sent.literal = json_extract(doc, 'sentDateTime')::VARCHAR
LEFT JOIN times AS delivered ON delivered.literal = json_extract(doc, 'deliveredDateTime')::VARCHAR
LEFT JOIN times AS completed ON completed.literal = json_extract(doc, 'completedDateTime')::VARCHAR
LEFT JOIN times AS voided ON voided.literal = json_extract(doc, 'voidedDateTime')::VARCHAR
WHERE accepted
