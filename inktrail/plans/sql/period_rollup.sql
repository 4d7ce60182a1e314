SELECT level, period, count(*) AS total_envelopes,
       sum(if(status = 'completed', 1, 0))::BIGINT AS total_completed,
       sum(if(status = 'voided', 1, 0))::BIGINT AS total_voided,
       sum(if(status = 'declined', 1, 0))::BIGINT AS total_declined,
       sum(if(status IN ('sent', 'delivered'), 1, 0))::BIGINT AS total_pending,
       round(1000 * total_completed / total_envelopes) / 10 AS completion_rate_pct,
       round(sum(round(hours_to_sign * 100)) / (10 * count(hours_to_sign))) / 10 + 0.0
           AS avg_hours_to_sign,
       count(DISTINCT sender_email) AS senders
FROM (SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS level,
             unnest([strftime(created_at, '%Y-%m'),
                     strftime(created_at, '%Y-Q') || quarter(created_at),
                     strftime(created_at, '%Y'), 'all']) AS period
      FROM envelopes)
GROUP BY level, period
