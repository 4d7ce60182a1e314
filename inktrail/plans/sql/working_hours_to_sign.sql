-- Adds up the overlap with office hours day by day.
WITH days AS (
    SELECT id, envelope_id, sent_at, completed_at IS NULL AS is_open,
           coalesce(completed_at, TIMESTAMP '2025-03-01') AS until,
           unnest(generate_series(sent_at::DATE::TIMESTAMP, greatest(sent_at, until),
                                  INTERVAL 1 DAY)) AS day
    FROM envelopes
    WHERE sent_at IS NOT NULL AND (completed_at IS NOT NULL OR status IN ('sent', 'delivered'))
)
SELECT envelope_id, is_open,
       sum(if(isodow(day) > 5, 0,
              greatest(0, date_diff('microsecond', greatest(sent_at, day + INTERVAL 9 HOUR),
                                    least(until, day + INTERVAL 17 HOUR)))))
           / 3.6e9 AS working_hours,
       working_hours > 16 AS breached
FROM days GROUP BY id, envelope_id, is_open
