-- The reading of every text that stands as a time in some document.
-- uses: deliveries, answers, retained
WITH documents AS (
    SELECT doc FROM deliveries UNION ALL SELECT doc FROM answers UNION ALL SELECT doc FROM retained
), written AS (
    SELECT DISTINCT
           unnest(regexp_extract_all(json(doc)::VARCHAR, 'DateTime":("[^"]*")', 1)) AS literal
    FROM documents
), parts AS (
    SELECT literal,
           regexp_extract(
               literal,
               '^"(\d{4}-\d\d-\d\d|\d{8})(?:[T ](\d\d:\d\d(?::\d\d)?|\d{4}|\d{6})(?:[.,](\d+))?'
               || '(?:Z|[+-]\d\d(?::?\d\d)?)?)?"$',
               ['day', 'clock', 'fraction']) AS part
    FROM written
)
SELECT literal,
       try_strptime(replace(part.day, '-', '') || rpad(replace(part.clock, ':', ''), 6, '0')
                    || '.' || rpad(part.fraction, 6, '0'), '%Y%m%d%H%M%S.%f') AS parsed
FROM parts
WHERE part.day <> ''
