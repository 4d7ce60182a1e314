-- uses: deliveries
WITH RECURSIVE nodes AS (
    SELECT seq, fetched_at, '$' AS path, doc AS value FROM deliveries
    WHERE origin = 'feed' AND doc IS NOT NULL
    UNION ALL
    SELECT seq, fetched_at,
           path || coalesce('.' || unnest(json_keys(value)), '[]'),
           unnest(list_concat(json_extract(value, '$.*'), json_extract(value, '$[*]')))
    FROM nodes
)
SELECT path,
       CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(value)) END AS json_type,
       count(*) AS occurrences, count(DISTINCT seq) AS documents,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM nodes WHERE path <> '$' GROUP BY 1, 2
