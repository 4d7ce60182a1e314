-- uses: snapshots
SELECT date_trunc('hour', changed_at) AS hour_start, status,
       count(DISTINCT (envelope_id, changed_at)) AS changes,
       count(DISTINCT envelope_id) AS envelope_count
FROM snapshots WHERE changed_at IS NOT NULL GROUP BY 1, 2
