-- uses: verdicts
SELECT envelope_id, max(seq) AS last_seq, arg_max(stage, seq) AS stage, last_good_seq,
       count(*) AS failures, min(fetched_at) AS failing_since,
       envelope_id IN (SELECT envelope_id FROM envelopes) AS is_stored
FROM (SELECT *, max(seq) FILTER (stage IS NULL) OVER (PARTITION BY envelope_id) AS last_good_seq
      FROM verdicts WHERE origin = 'feed' AND envelope_id IS NOT NULL)
WHERE coalesce(seq > last_good_seq, true)
GROUP BY envelope_id, last_good_seq
