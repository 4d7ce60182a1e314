-- The feed rows that pass the envelope stage.
-- uses: checked
SELECT envelope_id, seq, changed_at, fetched_at, status
FROM checked WHERE origin = 'feed' AND accepted
