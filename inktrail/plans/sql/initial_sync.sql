-- uses: merged_envelopes, merged_recipients
SELECT r.* EXCLUDE (run, source_seq), e.status AS envelope_status
FROM merged_recipients AS r JOIN merged_envelopes AS e USING (run, envelope_id)
WHERE run = 'initial'
