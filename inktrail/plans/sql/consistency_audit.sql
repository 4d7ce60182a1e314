WITH findings AS (
    SELECT envelope_id, 'orphan_recipients' AS issue
    FROM recipients ANTI JOIN envelopes USING (envelope_id)
    UNION
    SELECT envelope_id, 'no_recipients' FROM envelopes ANTI JOIN recipients USING (envelope_id)
    WHERE sent_at IS NOT NULL
    UNION
    SELECT envelope_id, 'completed_but_waiting'
    FROM envelopes AS e JOIN recipients AS r USING (envelope_id)
    WHERE e.status = 'completed' AND r.status IN ('created', 'sent', 'delivered')
    UNION
    SELECT envelope_id, 'missing_end_time' FROM envelopes
    WHERE status = 'completed' AND completed_at IS NULL OR status = 'voided' AND voided_at IS NULL
    UNION
    SELECT envelope_id, 'times_out_of_order' FROM envelopes
    WHERE sent_at < created_at OR delivered_at < greatest(created_at, sent_at)
       OR completed_at < greatest(created_at, sent_at, delivered_at)
    UNION
    SELECT envelope_id, 'unknown_status' FROM envelopes
    WHERE coalesce(status, '')
          NOT IN ('created', 'sent', 'delivered', 'completed', 'voided', 'declined')
)
SELECT *, (SELECT count(*) FROM recipients AS r
           WHERE r.envelope_id = findings.envelope_id) AS recipient_count
FROM findings
