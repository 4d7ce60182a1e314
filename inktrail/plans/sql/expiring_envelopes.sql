-- uses: retained
SELECT envelope_id, sender_email, subject, sent_at, sent_at + to_days(allowed) AS expires_at,
       sent_at + to_days(allowed) <= TIMESTAMP '2025-03-01' AS is_expired
FROM (SELECT *, CASE WHEN regexp_full_match(doc ->> 'expireAfter', '\d{1,4}')
                     THEN (doc ->> 'expireAfter')::INT END AS allowed
      FROM retained)
WHERE status IN ('sent', 'delivered') AND allowed > 0
  AND sent_at + to_days(allowed) <= TIMESTAMP '2025-03-15'
