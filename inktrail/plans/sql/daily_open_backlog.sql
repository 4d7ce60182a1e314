-- uses: lifetimes
WITH spans AS (
    SELECT sent_at::DATE AS opens, if(ended_at < sent_at, sent_at, ended_at)::DATE AS closes
    FROM lifetimes
), calendar AS (
    SELECT range::DATE AS day FROM range(DATE '2024-01-01', DATE '2025-03-01', INTERVAL 1 DAY)
)
SELECT day, count(*) FILTER (opens = day) AS opened, count(*) FILTER (closes = day) AS closed,
       count(opens) FILTER (coalesce(closes > day, true)) AS backlog,
       avg(day - opens) FILTER (coalesce(closes > day, true)) AS avg_age_days
FROM calendar LEFT JOIN spans ON opens <= day
GROUP BY day
