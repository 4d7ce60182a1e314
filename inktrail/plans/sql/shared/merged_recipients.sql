-- The recipients table after each of the runs.
-- uses: runs, recipient_rows
WITH stored AS (
    SELECT run, recipients.*, [run, envelope_id, recipient_id] AS key
    FROM runs JOIN recipients ON is_seeded
), replaceable AS (
    SELECT key, min(id) AS id FROM stored GROUP BY key
), winners AS (
    SELECT run, is_seeded, seq AS source_seq, [run, envelope_id, recipient_id] AS key,
           min((seq, item, pos)) OVER (PARTITION BY key) AS first_seen,
           recipient_rows.* EXCLUDE (origin, seq, item, pos, changed_at)
    FROM runs JOIN recipient_rows USING (origin)
    WHERE coalesce(changed_at >= since, true)
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC, item DESC, pos DESC) = 1
)
SELECT * EXCLUDE (key) FROM stored
ANTI JOIN (FROM replaceable SEMI JOIN winners USING (key)) USING (key, id)
UNION ALL BY NAME
SELECT coalesce(replaceable.id,
                if(is_seeded, (SELECT coalesce(max(id), 0) FROM recipients), 0)
                + row_number() OVER (PARTITION BY winners.run, replaceable.id IS NULL
                                     ORDER BY first_seen)) AS id,
       winners.* EXCLUDE (is_seeded, first_seen, key)
FROM winners LEFT JOIN replaceable USING (key)
