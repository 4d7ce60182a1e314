-- uses: synced_envelopes
SELECT * EXCLUDE (run, signed_count) FROM synced_envelopes WHERE run = 'whole_feed'
