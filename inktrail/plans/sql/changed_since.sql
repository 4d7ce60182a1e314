-- uses: deliveries
SELECT * FROM (
    SELECT unnest(['any', 'completed']) AS status_filter, seq, changed_at,
           doc ->> 'envelopeId' AS envelope_id, doc ->> 'status' AS status
    FROM deliveries WHERE origin = 'feed' AND coalesce(changed_at >= '2025-04-02', true))
WHERE status_filter IN ('any', status)
