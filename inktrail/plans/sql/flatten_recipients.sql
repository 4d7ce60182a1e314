-- uses: recipient_rows
SELECT * EXCLUDE (origin, item, changed_at) FROM recipient_rows WHERE origin = 'feed'
