-- uses: merged_envelopes, merged_recipients
SELECT unnest(['before', 'stopped']) AS phase, count(*) AS envelope_rows,
       (SELECT count(*) FROM recipients) AS recipient_rows,
       count(*) FILTER (status = 'completed') AS completed_rows,
       max(id) AS max_envelope_key,
       (SELECT max(id) FROM recipients) AS max_recipient_key,
       (SELECT arg_min(value, id)::TIMESTAMP FROM sync_state
        WHERE key = 'last_sync_at') AS last_sync_at
FROM envelopes
UNION ALL
SELECT 'restarted', count(*), (SELECT count(*) FROM merged_recipients WHERE run = 'incremental'),
       count(*) FILTER (status = 'completed'), max(id),
       (SELECT max(id) FROM merged_recipients WHERE run = 'incremental'), TIMESTAMP '2025-07-01'
FROM merged_envelopes WHERE run = 'incremental'
