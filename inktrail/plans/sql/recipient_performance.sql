-- uses: addressed
SELECT address, arg_max(name, id) AS name, count(*) AS requests,
       count(DISTINCT envelope_id) AS envelope_count, count(signed_at) AS signed,
       count(declined_at) AS declined, count(*) FILTER (status IN ('sent', 'delivered')) AS waiting,
       avg(hours_to_sign) AS avg_hours, median(hours_to_sign) AS median_hours
FROM addressed GROUP BY address
