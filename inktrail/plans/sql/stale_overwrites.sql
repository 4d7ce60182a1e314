-- uses: snapshots
WITH applied AS (
    SELECT DISTINCT ON (envelope_id) * FROM snapshots ORDER BY seq DESC
), newest AS (
    SELECT DISTINCT ON (envelope_id) * FROM snapshots ORDER BY changed_at DESC NULLS LAST, seq DESC
)
SELECT envelope_id, applied.seq AS applied_seq, applied.status AS applied_status,
       newest.seq AS newest_seq, newest.status AS newest_status,
       date_diff('microsecond', applied.changed_at, newest.changed_at) / 1e6 AS seconds_behind,
       coalesce(newest.status, '') IN ('completed', 'voided', 'declined')
           AND coalesce(applied.status, '') NOT IN ('completed', 'voided', 'declined') AS reopened
FROM applied JOIN newest USING (envelope_id)
WHERE applied.changed_at < newest.changed_at
