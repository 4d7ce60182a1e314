-- Holds while the stored checkpoint lies before the replayed period, so that no envelope is new.
-- uses: merged_envelopes
WITH versions AS (
    SELECT run, id, envelope_id, status,
           (status, subject, sender_name, sender_email, created_at, sent_at, delivered_at,
            completed_at, voided_at, void_reason, hours_to_sign) AS content
    FROM merged_envelopes
)
SELECT earlier.id, envelope_id, earlier.status AS status_before, later.status,
       earlier.content IS DISTINCT FROM later.content AS changed,
       TIMESTAMP '2025-07-01 01:00:00' AS synced_at
FROM versions AS later JOIN versions AS earlier USING (envelope_id)
WHERE later.run = 'replayed' AND earlier.run = 'incremental'
