-- Walks down from the roots; what is never reached is cyclic.
-- uses: retained
WITH RECURSIVE attempts AS (
    SELECT envelope_id, sent_at, completed_at,
           CASE WHEN replaces <> envelope_id AND replaces IN (SELECT envelope_id FROM envelopes)
                THEN replaces END AS parent
    FROM retained
), chains AS (
    SELECT envelope_id, envelope_id AS root_id, sent_at AS first_sent_at, 0 AS depth
    FROM attempts WHERE parent IS NULL
    UNION ALL
    SELECT attempts.envelope_id, root_id, first_sent_at, depth + 1
    FROM chains JOIN attempts ON attempts.parent = chains.envelope_id
)
SELECT envelope_id, root_id, depth,
       nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS chain_size,
       date_diff('microsecond', first_sent_at, completed_at) / 3.6e9 AS hours_from_first_send,
       root_id IS NULL AS is_cyclic
FROM attempts LEFT JOIN chains USING (envelope_id)
