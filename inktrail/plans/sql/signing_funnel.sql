-- uses: retained
SELECT template_id, count(*) AS created,
       count(coalesce(sent_at, delivered_at, signed_at, completed_at)) AS sent,
       count(coalesce(delivered_at, signed_at, completed_at)) AS opened,
       count(coalesce(signed_at, completed_at)) AS signed, count(completed_at) AS completed,
       avg(date_diff('microsecond', sent_at, delivered_at)) / 3.6e9 AS avg_hours_to_open,
       avg(date_diff('microsecond', sent_at, signed_at)) / 3.6e9 AS avg_hours_to_first_signature
FROM (SELECT *, (SELECT min(signed_at) FROM recipients AS r
                 WHERE r.envelope_id = retained.envelope_id) AS signed_at
      FROM retained)
GROUP BY template_id
