-- uses: addressed
WITH requests AS (
    SELECT r.id, address, r.sent_at,
           least(signed_at, declined_at, completed_at, voided_at) AS ended_at
    FROM addressed AS r LEFT JOIN envelopes USING (envelope_id)
    WHERE r.sent_at IS NOT NULL
      AND (signed_at IS NOT NULL OR declined_at IS NOT NULL OR r.status IN ('sent', 'delivered'))
)
SELECT *, (SELECT count(*) FROM requests AS other
           WHERE other.address = requests.address AND other.sent_at < requests.sent_at
             AND coalesce(other.ended_at > requests.sent_at, true)) AS queue_depth
FROM requests
