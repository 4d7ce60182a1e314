WITH resumed AS (
    SELECT 'stored' AS scenario, count(*) FILTER (key = 'last_sync_at') = 0 AS is_first,
           coalesce(max(id), 0) + 1 AS next_id,
           coalesce((arg_min(value, id) FILTER (key = 'last_sync_at'))::TIMESTAMP,
                    TIMESTAMP '2025-04-02 00:00:00.25') AS resume_at
    FROM sync_state
    UNION ALL SELECT 'first_run', true, 1, TIMESTAMP '2025-04-02 00:00:00.25'
), state AS (
    SELECT 'stored' AS scenario, id, key, value FROM sync_state
    UNION ALL SELECT scenario, next_id, 'last_sync_at', NULL FROM resumed WHERE is_first
)
SELECT scenario, id, key, if(key = 'last_sync_at', '2025-07-01T00:00:00.250000', value) AS value,
       resume_at, strftime(resume_at, '%Y-%m-%dT%H:%M:%SZ') AS from_date
FROM state JOIN resumed USING (scenario)
