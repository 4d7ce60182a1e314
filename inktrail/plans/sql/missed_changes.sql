-- uses: runs, snapshots
SELECT envelope_id, count(*) FILTER (fetched_at > since) AS missed,
       arg_max(seq, (changed_at, seq)) FILTER (fetched_at > since) AS seq,
       max(changed_at) FILTER (fetched_at > since) AS changed_at,
       arg_max_null(status, (changed_at, seq)) FILTER (fetched_at > since) AS status,
       bool_or(is_superseded) AS is_superseded
FROM (SELECT *, bool_or(changed_at >= since) OVER (PARTITION BY envelope_id) AS is_superseded
      FROM snapshots, (SELECT since FROM runs WHERE run = 'incremental'))
WHERE changed_at < since
GROUP BY envelope_id
HAVING missed > 0
