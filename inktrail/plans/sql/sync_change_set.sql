-- uses: envelope_rows
WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY envelope_id) AS versions
    FROM envelope_rows WHERE origin = 'feed'
    QUALIFY seq = max(seq) OVER (PARTITION BY envelope_id)
), compared AS (
    SELECT envelope_id, seq, versions, stored.id, to_json(stored) AS was, to_json(latest) AS becomes
    FROM latest LEFT JOIN envelopes AS stored USING (envelope_id)
), differing AS (
    SELECT *, list_filter(
        ['status', 'subject', 'sender_name', 'sender_email', 'created_at', 'sent_at',
         'delivered_at', 'completed_at', 'voided_at', 'void_reason', 'hours_to_sign'],
        lambda c: id IS NOT NULL AND (was ->> c) IS DISTINCT FROM (becomes ->> c)) AS names
    FROM compared
)
SELECT envelope_id, seq, versions,
       CASE WHEN id IS NULL THEN 'insert'
            WHEN names = [] THEN 'unchanged' ELSE 'update' END AS action,
       coalesce(array_to_string(names, ','), '') AS changed_columns,
       len(list_filter(names, lambda c: (becomes ->> c) IS NULL))::INT AS nulled_columns,
       was ->> 'status' AS old_status, becomes ->> 'status' AS new_status
FROM differing
