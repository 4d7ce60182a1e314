-- The envelopes that have a sender address.
SELECT *, lower(trim(sender_email, ' ')) AS sender
FROM envelopes WHERE trim(sender_email, ' ') <> ''
