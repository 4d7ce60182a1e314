-- uses: retained, times
SELECT id, envelope_id, template_id, parsed AS declined_at,
       length(doc ->> 'emailBlurb')::INT AS blurb_chars, department, cost_center
FROM retained LEFT JOIN times ON literal = json_extract(doc, 'declinedDateTime')::VARCHAR
