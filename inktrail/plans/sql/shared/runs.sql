-- The syncs that the plans make: their documents, and whether they start from the stored tables.
SELECT 'whole_feed' AS run, 'feed' AS origin, NULL::TIMESTAMP AS since, true AS is_seeded
UNION ALL SELECT 'pages', 'pages', NULL, true
UNION ALL SELECT 'all_answers', 'refetch', NULL, true
UNION ALL SELECT 'initial', 'feed', TIMESTAMP '2025-04-02', false
UNION ALL SELECT 'replayed', 'feed', TIMESTAMP '2025-05-01', false
UNION ALL
SELECT 'incremental', 'feed',
       date_trunc('second', coalesce(arg_min(value, id)::TIMESTAMP, TIMESTAMP '2025-04-02')), true
FROM sync_state WHERE key = 'last_sync_at'
