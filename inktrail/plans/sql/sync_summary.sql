-- uses: runs, verdicts
SELECT count(*) AS found, count(*) - count(stage) AS synced, count(stage) AS errors,
       count(*) FILTER (stage = 'envelope') AS envelope_errors,
       count(*) FILTER (stage = 'recipients') AS recipient_errors,
       count(DISTINCT envelope_id) FILTER (accepted) AS envelopes,
       count(DISTINCT envelope_id) FILTER (accepted AND lacks_recipients) AS lookups
FROM runs JOIN verdicts USING (origin)
WHERE run = 'incremental' AND coalesce(changed_at >= since, true)
