-- The stored envelopes with their retained document and its custom fields.
SELECT *, doc ->> 'templateId' AS template_id,
       list_filter(fields, lambda f: (f ->> 'name') = 'department')[1] ->> 'value' AS department,
       list_filter(fields, lambda f: (f ->> 'name') = 'cost_center')[1] ->> 'value' AS cost_center,
       list_filter(fields, lambda f: (f ->> 'name') = 'replaces')[1] ->> 'value' AS replaces
FROM (SELECT *, try_cast(raw_json AS JSON) AS doc,
             json_extract(doc, '$.customFields.textCustomFields[*]') AS fields
      FROM envelopes)
