-- uses: snapshots
SELECT envelope_id, min(changed_at) FILTER (status IN ('sent', 'delivered')) AS pending_since,
       pending_since + INTERVAL 72 HOUR AS due_at,
       min(changed_at) FILTER (status IN ('completed', 'voided', 'declined')) AS closed_at
FROM snapshots GROUP BY envelope_id
HAVING due_at < (SELECT max(changed_at) FROM snapshots) AND coalesce(closed_at > due_at, true)
