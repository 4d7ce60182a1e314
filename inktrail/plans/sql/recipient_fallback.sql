-- uses: checked
SELECT seq, envelope_id,
       CASE WHEN NOT lacks_recipients THEN 'embedded'
            WHEN people IS NULL THEN 'unavailable' ELSE 'lookup' END AS source,
       CASE WHEN json_type(people) = 'OBJECT' THEN len(elements)::INT END AS recipient_count
FROM checked WHERE origin = 'feed' AND accepted
