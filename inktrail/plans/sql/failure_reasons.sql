SELECT kind, nullif(trim(regexp_replace(lower(given), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS reason,
       count(*) AS cases, 100 * count(*) / sum(count(*)) OVER (PARTITION BY kind) AS share_pct,
       (rank() OVER (PARTITION BY kind ORDER BY count(*) DESC))::INT AS reason_rank
FROM (SELECT 'void' AS kind, void_reason AS given FROM envelopes WHERE status = 'voided'
      UNION ALL SELECT 'decline', decline_reason FROM recipients WHERE status = 'declined')
GROUP BY 1, 2
