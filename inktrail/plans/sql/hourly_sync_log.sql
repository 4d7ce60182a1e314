-- uses: verdicts
WITH feed AS (
    SELECT *, accepted
              AND NOT EXISTS (SELECT 1 FROM envelopes AS e WHERE e.envelope_id = v.envelope_id)
              AND fetched_at = min(fetched_at) OVER (PARTITION BY envelope_id, accepted) AS is_new
    FROM verdicts AS v WHERE origin = 'feed'
)
SELECT fetched_at AS run_at, count(*) AS found, count(*) - count(stage) AS synced,
       count(stage) AS errors, count(DISTINCT envelope_id) FILTER (is_new) AS inserted,
       count(DISTINCT envelope_id) FILTER (accepted AND NOT is_new) AS updated,
       ((SELECT count(*) FROM envelopes) + sum(inserted) OVER (ORDER BY fetched_at))::BIGINT
           AS envelope_rows
FROM feed GROUP BY fetched_at
