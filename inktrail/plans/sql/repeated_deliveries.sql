-- uses: checked
SELECT envelope_id, count(*) AS deliveries, count(DISTINCT payload) AS versions,
       count(*) - count(DISTINCT payload) AS repeats,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM checked
WHERE origin = 'feed' AND accepted
GROUP BY envelope_id
HAVING repeats > 0
