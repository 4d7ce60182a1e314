-- uses: verdicts
SELECT time_bucket(INTERVAL 6 HOUR, fetched_at) - to_hours(back) AS window_start, count(*) AS found,
       count(*) FILTER (stage = 'envelope') AS envelope_errors,
       count(*) FILTER (stage = 'recipients') AS recipient_errors,
       100 * count(stage) / count(*) AS error_pct, count(*) FILTER (hours > 2) AS late,
       max(hours) AS max_lag_hours
FROM (SELECT fetched_at, stage, unnest([0, 6, 12, 18]) AS back,
             date_diff('microsecond', changed_at, fetched_at) / 3.6e9 AS hours
      FROM verdicts WHERE origin = 'feed')
GROUP BY 1
