WITH overall AS (
    SELECT count(*) AS total,
           round(sum(round(hours_to_sign * 100)) / (10 * count(hours_to_sign))) / 10 + 0.0
               AS avg_hours_to_sign
    FROM envelopes
), senders AS (
    SELECT sender_name, sender_email, count(*) AS total_sent,
           round(sum(round(hours_to_sign * 100)) / (10 * count(hours_to_sign))) / 10 + 0.0
               AS avg_hours_to_sign,
           count(*) FILTER (status IN ('sent', 'delivered')) AS pending,
           sum((SELECT count(*) FROM recipients AS r
                WHERE r.envelope_id = e.envelope_id AND r.status IN ('sent', 'delivered')
                  AND e.status IN ('sent', 'delivered')))::BIGINT AS waiting_recipients
    FROM envelopes AS e GROUP BY 1, 2
)
SELECT sender_name, sender_email, total_sent,
       100 * total_sent / (SELECT total FROM overall) AS share_pct,
       avg_hours_to_sign - (SELECT avg_hours_to_sign FROM overall) AS hours_gap,
       pending, waiting_recipients
FROM senders
