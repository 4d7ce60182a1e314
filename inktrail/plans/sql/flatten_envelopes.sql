-- uses: envelope_rows
SELECT * EXCLUDE (origin, item, changed_at, fetched_at) FROM envelope_rows WHERE origin = 'feed'
