-- The envelopes table after each of the runs, without the raw JSON.
-- uses: runs, envelope_rows
WITH stored AS (
    SELECT run, envelopes.* EXCLUDE (raw_json) FROM runs JOIN envelopes ON is_seeded
), winners AS (
    SELECT run, is_seeded, seq AS source_seq,
           min((seq, item)) OVER (PARTITION BY run, envelope_id) AS first_seen,
           envelope_rows.* EXCLUDE (origin, seq, item, changed_at, fetched_at, raw_json)
    FROM runs JOIN envelope_rows USING (origin)
    WHERE coalesce(changed_at >= since, true)
    QUALIFY row_number() OVER (PARTITION BY run, envelope_id ORDER BY seq DESC, item DESC) = 1
)
SELECT * FROM stored ANTI JOIN winners USING (run, envelope_id)
UNION ALL BY NAME
SELECT coalesce(stored.id,
                if(is_seeded, (SELECT coalesce(max(id), 0) FROM envelopes), 0)
                + row_number() OVER (PARTITION BY run, stored.id IS NULL
                                     ORDER BY first_seen)) AS id,
       winners.* EXCLUDE (is_seeded, first_seen)
FROM winners LEFT JOIN stored USING (run, envelope_id)
