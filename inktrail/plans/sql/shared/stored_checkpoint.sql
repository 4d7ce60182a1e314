-- One row: the stored checkpoint, or null.
SELECT arg_min(value, id)::TIMESTAMP AS last_sync_at FROM sync_state WHERE key = 'last_sync_at'
