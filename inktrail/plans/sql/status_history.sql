-- uses: snapshots
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY envelope_id ORDER BY changed_at, seq) AS place,
           row_number() OVER (PARTITION BY envelope_id, status
                              ORDER BY changed_at, seq) AS own_place
    FROM snapshots WHERE changed_at IS NOT NULL
), spells AS (
    SELECT envelope_id, status, min(place) AS place, min(changed_at) AS valid_from,
           count(*) AS snapshots
    FROM islands GROUP BY envelope_id, status, place - own_place
)
SELECT envelope_id, (row_number() OVER w)::INT AS version, status, valid_from,
       lead(valid_from) OVER w AS valid_to, snapshots, lead(place) OVER w IS NULL AS is_current
FROM spells WINDOW w AS (PARTITION BY envelope_id ORDER BY place)
