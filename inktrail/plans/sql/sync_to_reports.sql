-- uses: synced_envelopes
SELECT strftime(created_at, '%Y-%m') AS year_month, count(*) AS total_sent,
       count(*) FILTER (status = 'completed') AS total_completed,
       round(sum(round(hours_to_sign * 100)) / (10 * count(hours_to_sign))) / 10 + 0.0
           AS avg_hours_to_sign,
       count(*) FILTER (status IN ('sent', 'delivered')) AS total_pending,
       sum(recipient_count)::BIGINT AS recipient_rows
FROM synced_envelopes WHERE run = 'incremental' GROUP BY 1
