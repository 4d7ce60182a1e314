-- uses: snapshots
SELECT seq, envelope_id, fetched_at, lag(seq) OVER w IS NULL AND e.id IS NULL AS is_new,
       lag(s.status, 1, e.status) OVER w AS from_status, s.status AS to_status
FROM snapshots AS s LEFT JOIN envelopes AS e USING (envelope_id)
WINDOW w AS (PARTITION BY envelope_id ORDER BY seq)
QUALIFY is_new OR from_status IS DISTINCT FROM to_status
