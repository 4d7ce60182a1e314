WITH steps AS (
    SELECT count(*) AS signatures,
           date_diff('microsecond', min(sent_at), max(signed_at)) / 3.6e9 AS hours,
           (count(*) OVER (PARTITION BY envelope_id))::INT AS step_count,
           (row_number() OVER (PARTITION BY envelope_id ORDER BY routing_order))::INT AS step_no,
           row_number() OVER (PARTITION BY envelope_id ORDER BY hours DESC, routing_order) AS place
    FROM recipients
    WHERE routing_order IS NOT NULL AND sent_at IS NOT NULL AND signed_at IS NOT NULL
      AND envelope_id IN (SELECT envelope_id FROM envelopes WHERE status = 'completed')
    GROUP BY envelope_id, routing_order
)
SELECT step_count, step_no, count(*) AS envelope_count, sum(signatures)::BIGINT AS signatures,
       avg(hours) AS avg_hours, max(hours) AS max_hours, count(*) FILTER (place = 1) AS slowest_in
FROM steps GROUP BY 1, 2
