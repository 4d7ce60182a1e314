SELECT e.envelope_id, sender_email, count(r.id) OVER (PARTITION BY e.id) AS waiting,
       r.id AS blocker_id, r.email AS blocker_email, routing_order,
       coalesce(r.sent_at, e.sent_at) AS waiting_since,
       (date_diff('microsecond', waiting_since, greatest(waiting_since, TIMESTAMP '2025-03-01'))
        // 86400000000)::INT AS days_waiting
FROM envelopes AS e
LEFT JOIN recipients AS r ON r.envelope_id = e.envelope_id AND r.status IN ('sent', 'delivered')
WHERE e.status IN ('sent', 'delivered')
QUALIFY row_number() OVER (PARTITION BY e.id
                           ORDER BY routing_order NULLS LAST, r.sent_at NULLS LAST, r.id) = 1
