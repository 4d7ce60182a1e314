-- uses: retained
WITH placed AS (
    SELECT envelope_id, status, hours_to_sign,
           [nullif(lower(trim(department, ' ')), ''), strftime(created_at, '%Y-%m')] AS cell
    FROM retained
), people AS (
    SELECT cell, count(*) AS people, count(declined_at) AS declines, avg(r.hours_to_sign) AS hours
    FROM placed JOIN recipients AS r USING (envelope_id) GROUP BY cell
)
SELECT cell[1] AS department, cell[2] AS year_month, count(*) AS envelope_count,
       count(*) FILTER (status = 'completed') AS completed,
       coalesce(max(people), 0) AS recipient_count, coalesce(max(declines), 0) AS declines,
       avg(hours_to_sign) AS avg_envelope_hours, max(hours) AS avg_recipient_hours
FROM placed LEFT JOIN people USING (cell) GROUP BY 1, 2
