-- uses: sent_by
WITH days AS (
    SELECT DISTINCT sender, created_at::DATE AS day FROM sent_by WHERE created_at IS NOT NULL
)
SELECT sender, day, count(*) FILTER (age = 0) AS created,
       count(*) FILTER (age BETWEEN 0 AND 6) AS last_7_days,
       count(*) FILTER (age BETWEEN 1 AND 28) AS prior_28_days,
       (min(age) FILTER (age > 0))::INT AS days_since_previous,
       created >= 3 AND 28 * created > 4 * prior_28_days AS is_spike
FROM (SELECT sender, day, day - created_at::DATE AS age FROM days JOIN sent_by USING (sender))
GROUP BY sender, day
