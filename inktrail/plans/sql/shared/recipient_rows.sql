-- One typed recipient row per element of each sound document.
-- uses: verdicts, times
SELECT origin, seq, item, changed_at, pos, envelope_id,
       e ->> 'recipientId' AS recipient_id, e ->> 'name' AS name, e ->> 'email' AS email,
       e ->> 'roleName' AS role_name, e ->> 'status' AS status,
       coalesce(trunc((e ->> 'routingOrder')::DOUBLE), 0)::INT AS routing_order,
       sent.parsed AS sent_at, delivered.parsed AS delivered_at, signed.parsed AS signed_at,
       declined.parsed AS declined_at, e ->> 'declinedReason' AS decline_reason,
       printf('%.2f', date_diff('microsecond', sent.parsed, signed.parsed) / 1e6 / 3600)::DOUBLE
           + 0.0 AS hours_to_sign
FROM (SELECT origin, seq, item, changed_at, envelope_id, unnest(elements) AS e,
             (generate_subscripts(elements, 1) - 1)::INT AS pos
      FROM verdicts WHERE stage IS NULL)
LEFT JOIN times AS sent ON sent.literal = json_extract(e, 'sentDateTime')::VARCHAR
LEFT JOIN times AS delivered ON delivered.literal = json_extract(e, 'deliveredDateTime')::VARCHAR
LEFT JOIN times AS signed ON signed.literal = json_extract(e, 'signedDateTime')::VARCHAR
LEFT JOIN times AS declined ON declined.literal = json_extract(e, 'declinedDateTime')::VARCHAR
