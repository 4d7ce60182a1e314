-- uses: synced_envelopes, followed_pages, stored_checkpoint
SELECT * EXCLUDE (run, signed_count),
       if(EXISTS (FROM followed_pages WHERE page_no IS NULL),
          (FROM stored_checkpoint), TIMESTAMP '2025-07-01') AS last_sync_at
FROM synced_envelopes WHERE run = 'pages'
