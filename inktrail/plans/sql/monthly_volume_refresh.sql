-- A full recount after every load.
-- uses: envelope_rows
WITH loads AS (
    SELECT DISTINCT strftime(fetched_at, '%Y-%m') AS load_month FROM envelope_feed
), versions AS (
    SELECT envelope_id, seq, strftime(fetched_at, '%Y-%m') AS loaded, created_at, status,
           hours_to_sign
    FROM envelope_rows WHERE origin = 'feed'
    UNION ALL
    SELECT envelope_id, NULL, '', created_at, status, hours_to_sign FROM envelopes
), states AS (
    SELECT * FROM loads JOIN versions ON loaded <= load_month
    QUALIFY rank() OVER (PARTITION BY load_month, envelope_id ORDER BY seq DESC NULLS LAST) = 1
)
SELECT load_month, strftime(created_at, '%Y-%m') AS year_month, count(*) AS total_sent,
       count(*) FILTER (status = 'completed') AS total_completed,
       round(sum(round(hours_to_sign * 100)) / (10 * count(hours_to_sign))) / 10 + 0.0
           AS avg_hours_to_sign
FROM states GROUP BY 1, 2
