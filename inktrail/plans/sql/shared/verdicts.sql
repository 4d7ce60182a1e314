-- The stage at which each document fails; null if it is sound.
-- uses: checked
SELECT *,
       CASE WHEN NOT accepted THEN 'envelope'
            WHEN json_type(people) IS DISTINCT FROM 'OBJECT' THEN 'recipients'
            WHEN [] <> list_filter(
                json_type(people, ['signers', 'carbonCopies', 'certifiedDeliveries', 'agents']),
                lambda kind: kind <> 'ARRAY') THEN 'recipients'
            WHEN [] <> list_filter(elements, lambda e:
                json_type(e) <> 'OBJECT'
                OR [] <> list_filter(
                    json_extract(e, ['sentDateTime', 'deliveredDateTime', 'signedDateTime',
                                     'declinedDateTime']),
                    lambda t: json_type(t) <> 'VARCHAR'
                              AND t::VARCHAR NOT IN ('null', 'false', '0', '0.0', '[]', '{}'))
                OR NOT regexp_full_match(json_extract(e, 'routingOrder')::VARCHAR,
                                         '" *[+-]?\d+ *"|-?\d.*')
                OR trunc(try_cast(e ->> 'routingOrder' AS DOUBLE))
                   NOT BETWEEN -2147483648 AND 2147483647) THEN 'recipients'
       END AS stage
FROM checked
