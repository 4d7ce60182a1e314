-- uses: synced_envelopes
SELECT * EXCLUDE (run) FROM synced_envelopes WHERE run = 'incremental'
