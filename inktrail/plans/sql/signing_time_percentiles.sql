SELECT strftime(created_at, '%Y-%m') AS year_month, count(*) AS measured,
       min(hours_to_sign) AS min_hours, quantile_cont(hours_to_sign, 0.25) AS p25,
       quantile_cont(hours_to_sign, 0.5) AS p50, quantile_cont(hours_to_sign, 0.75) AS p75,
       quantile_cont(hours_to_sign, 0.9) AS p90, quantile_cont(hours_to_sign, 0.99) AS p99,
       max(hours_to_sign) AS max_hours
FROM envelopes WHERE hours_to_sign IS NOT NULL GROUP BY 1
