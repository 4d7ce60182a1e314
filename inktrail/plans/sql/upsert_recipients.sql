-- uses: merged_recipients
SELECT * EXCLUDE (run) FROM merged_recipients WHERE run = 'whole_feed'
