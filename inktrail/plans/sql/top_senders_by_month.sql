-- uses: sent_by
WITH ranked AS (
    SELECT date_trunc('month', created_at) AS month, sender, count(*) AS total_sent,
           (rank() OVER (PARTITION BY month ORDER BY count(*) DESC))::INT AS sender_rank,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY month) AS share_pct
    FROM sent_by WHERE created_at IS NOT NULL GROUP BY 1, 2
)
SELECT strftime(month, '%Y-%m') AS year_month, sender, total_sent, sender_rank, share_pct,
       (SELECT sender_rank FROM ranked AS earlier
        WHERE earlier.sender = ranked.sender
          AND earlier.month = ranked.month - INTERVAL 1 MONTH) AS previous_rank
FROM ranked WHERE sender_rank <= 10
