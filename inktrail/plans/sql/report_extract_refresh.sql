SELECT view_name, strftime(created_at, '%Y-%m') AS year_month, count(*) AS row_count,
       count(*) - count(subject) AS null_subjects,
       coalesce(sum(length(subject)), 0)::BIGINT AS subject_chars
FROM (SELECT 'vw_envelopes' AS view_name, created_at, subject FROM envelopes
      UNION ALL
      SELECT 'vw_recipients', created_at, subject
      FROM envelopes JOIN recipients USING (envelope_id))
GROUP BY 1, 2
UNION ALL SELECT 'vw_kpis', NULL, 1, NULL, NULL
UNION ALL SELECT 'vw_monthly_volume', NULL, count(*), NULL, NULL
          FROM (SELECT DISTINCT date_trunc('month', created_at) FROM envelopes)
UNION ALL SELECT 'vw_sender_ranking', NULL, count(*), NULL, NULL
          FROM (SELECT DISTINCT sender_name, sender_email FROM envelopes)
