-- uses: deliveries, times
SELECT seq, field, doc ->> field AS raw_text, parsed,
       strftime(parsed, '%Y-%m-%dT%H:%M:%SZ') AS iso_seconds,
       strftime(parsed, '%Y-%m-%dT%H:%M:%S.%f') AS iso_micros
FROM (SELECT *, unnest(['createdDateTime', 'sentDateTime', 'deliveredDateTime',
                        'completedDateTime', 'voidedDateTime']) AS field
      FROM deliveries WHERE origin = 'feed')
LEFT JOIN times ON literal = json_extract(doc, field)::VARCHAR
WHERE json_type(doc, field) = 'VARCHAR'
