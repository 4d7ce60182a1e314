-- The recipients that have an address.
SELECT *, lower(trim(email, ' ')) AS address FROM recipients WHERE trim(email, ' ') <> ''
