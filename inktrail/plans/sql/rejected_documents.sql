-- The wording of the reason is not compared.
-- uses: verdicts
SELECT seq, coalesce(envelope_id, '?') AS envelope_id, stage, payload
FROM verdicts WHERE origin = 'feed' AND stage IS NOT NULL
