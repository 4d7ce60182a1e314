-- New ids are those of a sync in one piece; a stream may hand them out in another order.
-- uses: merged_recipients
SELECT * EXCLUDE (run, source_seq) FROM merged_recipients WHERE run = 'pages'
