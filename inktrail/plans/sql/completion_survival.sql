-- uses: lifetimes
WITH fates AS (
    SELECT strftime(sent_at, '%Y-%m') AS cohort,
           greatest(date_diff('microsecond', sent_at, least(ended_at, TIMESTAMP '2025-03-01'))
                    // 86400000000, 0)::INT AS days,
           CASE WHEN coalesce(ended_at >= '2025-03-01', true) THEN 'censored'
                WHEN ended_at = completed_at THEN 'completed' ELSE 'failed' END AS fate
    FROM lifetimes WHERE sent_at < '2025-03-01'
), counts AS (
    SELECT cohort, days,
           (SELECT count(*) FROM fates AS f
            WHERE f.cohort = fates.cohort AND f.days >= fates.days) AS at_risk,
           count(*) FILTER (fate = 'completed') AS completed,
           count(*) FILTER (fate = 'failed') AS failed,
           count(*) FILTER (fate = 'censored') AS censored
    FROM fates GROUP BY cohort, days
), curves AS (
    SELECT *, product(1 - (completed + failed) / at_risk) OVER w AS open_share,
           coalesce(product(1 - (completed + failed) / at_risk)
                    OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS open_before
    FROM counts WINDOW w AS (PARTITION BY cohort ORDER BY days)
)
SELECT * EXCLUDE (open_before),
       sum(completed / at_risk * open_before) OVER (PARTITION BY cohort ORDER BY days)
           AS completed_share
FROM curves
