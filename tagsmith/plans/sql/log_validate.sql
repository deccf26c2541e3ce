-- Page-log messages naming a user and a page.
SELECT msg_id, value FROM page_log
WHERE json_valid(value) AND json_type(value) = 'OBJECT'
  AND json_type(value, '$.common') = 'OBJECT'
  AND COALESCE(json_extract_string(value, '$.common.uid'), '') <> ''
  AND COALESCE(json_extract_string(value, '$.page.page_id'), '') <> ''
