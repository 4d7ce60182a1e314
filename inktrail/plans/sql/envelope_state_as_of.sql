-- uses: snapshots
WITH answered AS (
    SELECT *,
           (SELECT seq FROM snapshots AS s
            WHERE s.envelope_id = r.envelope_id AND changed_at <= requested_at
            ORDER BY changed_at DESC, seq DESC LIMIT 1) AS true_seq,
           (SELECT max(seq) FROM snapshots AS s
            WHERE s.envelope_id = r.envelope_id AND fetched_at <= requested_at) AS known_seq
    FROM (SELECT DISTINCT * FROM lookup_requests
          WHERE envelope_id IS NOT NULL AND requested_at IS NOT NULL) AS r
)
SELECT answered.envelope_id, requested_at, true_seq, actual.status AS true_status, known_seq,
       known.status AS known_status, actual.status IS DISTINCT FROM known.status AS differs
FROM answered
LEFT JOIN snapshots AS actual ON actual.seq = true_seq
LEFT JOIN snapshots AS known ON known.seq = known_seq
