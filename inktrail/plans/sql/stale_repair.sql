-- uses: runs, envelope_rows, merged_envelopes
WITH taken AS (
    SELECT envelope_rows.* FROM runs JOIN envelope_rows USING (origin)
    WHERE run = 'incremental' AND coalesce(changed_at >= since, true)
), versions AS (
    SELECT envelope_id, changed_at, status,
           (status, subject, sender_name, sender_email, created_at, sent_at, delivered_at,
            completed_at, voided_at, void_reason, hours_to_sign) AS content,
           row_number() OVER (PARTITION BY envelope_id ORDER BY seq DESC) = 1 AS is_applied,
           row_number() OVER (PARTITION BY envelope_id
                              ORDER BY changed_at DESC NULLS LAST, seq DESC) = 1 AS is_newest
    FROM taken
)
SELECT id, envelope_id, applied.status AS status_before, newest.status,
       applied.content IS DISTINCT FROM newest.content AS changed,
       TIMESTAMP '2025-07-01 01:00:00' AS synced_at
FROM versions AS applied
JOIN versions AS newest USING (envelope_id)
JOIN merged_envelopes USING (envelope_id)
WHERE run = 'incremental' AND applied.is_applied AND newest.is_newest
  AND applied.changed_at < newest.changed_at
