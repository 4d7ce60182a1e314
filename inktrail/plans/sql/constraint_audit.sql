WITH tables AS (
    SELECT 'envelopes' AS table_name, to_json(e) AS row_values FROM envelopes AS e
    UNION ALL SELECT 'recipients', to_json(r) FROM recipients AS r
    UNION ALL SELECT 'sync_state', to_json(s) FROM sync_state AS s
), limits (table_name, column_name, allowed) AS (
    VALUES ('envelopes', 'envelope_id', 100), ('envelopes', 'status', 50),
           ('envelopes', 'subject', 500), ('envelopes', 'sender_name', 200),
           ('envelopes', 'sender_email', 200), ('recipients', 'envelope_id', 100),
           ('recipients', 'recipient_id', 50), ('recipients', 'name', 200),
           ('recipients', 'email', 200), ('recipients', 'role_name', 200),
           ('recipients', 'status', 50), ('sync_state', 'key', 100), ('sync_state', 'value', 500)
)
SELECT table_name, column_name, 'max_length' AS rule, count(row_values) AS rows_checked,
       count(*) FILTER (length(row_values ->> column_name) > allowed) AS violations,
       max(length(row_values ->> column_name))::INT AS longest
FROM limits LEFT JOIN tables USING (table_name) GROUP BY 1, 2
UNION ALL
SELECT 'envelopes', 'envelope_id', 'required', count(*), count(*) - count(envelope_id), NULL
FROM envelopes
UNION ALL
SELECT 'envelopes', 'envelope_id', 'unique', count(*),
       count(envelope_id) - count(DISTINCT envelope_id), NULL
FROM envelopes
UNION ALL
SELECT 'sync_state', 'key', 'unique', count(*), count(key) - count(DISTINCT key), NULL
FROM sync_state
UNION ALL
SELECT 'recipients', 'envelope_id,recipient_id', 'unique', (SELECT count(*) FROM recipients),
       count(*) - count(DISTINCT (envelope_id, recipient_id)), NULL
FROM recipients WHERE envelope_id IS NOT NULL AND recipient_id IS NOT NULL
