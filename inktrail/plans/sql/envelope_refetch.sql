-- uses: verdicts, synced_envelopes, stored_checkpoint
WITH requested AS (
    SELECT envelope_id FROM verdicts WHERE origin = 'feed' AND envelope_id IS NOT NULL
    GROUP BY envelope_id HAVING arg_max(stage IS NOT NULL, seq)
), outcomes AS (
    SELECT envelope_id,
           CASE WHEN envelope_docs.payload IS NULL THEN 'unavailable'
                WHEN answer.seq IS NULL THEN 'envelope'
                ELSE coalesce(answer.stage, 'synced') END AS outcome
    FROM requested LEFT JOIN envelope_docs USING (envelope_id)
    LEFT JOIN (FROM verdicts WHERE origin = 'refetch') AS answer USING (envelope_id)
), written AS (
    SELECT * EXCLUDE (run) FROM synced_envelopes JOIN outcomes USING (envelope_id)
    WHERE run = 'all_answers' AND outcome IN ('synced', 'recipients')
), untouched AS (
    SELECT * EXCLUDE (raw_json, people, signed),
           coalesce(people, 0) AS recipient_count, coalesce(signed, 0) AS signed_count
    FROM (FROM envelopes FULL JOIN outcomes USING (envelope_id))
    LEFT JOIN (SELECT envelope_id, count(*) AS people, count(signed_at) AS signed
               FROM recipients GROUP BY envelope_id) USING (envelope_id)
    WHERE envelope_id NOT IN (SELECT envelope_id FROM written)
)
SELECT *, (FROM stored_checkpoint) AS last_sync_at
FROM (FROM written UNION ALL BY NAME FROM untouched)
