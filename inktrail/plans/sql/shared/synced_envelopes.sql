-- The envelopes after each of the runs, with counts of their recipients.
-- uses: merged_envelopes, merged_recipients
SELECT merged_envelopes.* EXCLUDE (source_seq),
       coalesce(people, 0) AS recipient_count, coalesce(signed, 0) AS signed_count
FROM merged_envelopes
LEFT JOIN (SELECT run, envelope_id, count(*) AS people, count(signed_at) AS signed
           FROM merged_recipients GROUP BY ALL) USING (run, envelope_id)
