-- uses: addressed, sent_by
SELECT envelope_id, lag(envelope_id) OVER w AS previous_envelope_id, sender,
       len(addresses)::INT AS address_count,
       date_diff('microsecond', lag(sent_at) OVER w, sent_at) / 1e6 AS gap_seconds
FROM sent_by
JOIN (SELECT envelope_id, list_sort(list(DISTINCT address)) AS addresses
      FROM addressed GROUP BY 1) USING (envelope_id)
WHERE sent_at IS NOT NULL
WINDOW w AS (PARTITION BY sender, subject, addresses ORDER BY sent_at, id)
QUALIFY gap_seconds <= 1800
