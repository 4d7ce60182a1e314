-- uses: deliveries
WITH asked AS (
    SELECT envelope_id, count(*) AS requests FROM lookup_requests
    WHERE envelope_id IS NOT NULL GROUP BY 1
), feed AS (
    SELECT *, doc ->> 'envelopeId' AS envelope_id FROM deliveries WHERE origin = 'feed'
)
SELECT envelope_id, requests, seq IS NOT NULL AS found, seq, changed_at,
       doc ->> 'status' AS status, payload
FROM asked LEFT JOIN feed USING (envelope_id)
QUALIFY row_number() OVER (PARTITION BY envelope_id ORDER BY seq DESC) = 1
