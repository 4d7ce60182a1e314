-- The sent envelopes with the time of their first outcome.
SELECT sent_at, completed_at,
       least(completed_at, voided_at,
             (SELECT min(declined_at) FROM recipients AS r
              WHERE r.envelope_id = envelopes.envelope_id)) AS ended_at
FROM envelopes WHERE sent_at IS NOT NULL
