-- uses: merged_envelopes
SELECT * EXCLUDE (run) FROM merged_envelopes WHERE run = 'whole_feed'
