-- Change messages of order_info (any db, any op).
SELECT msg_id, value FROM cdc_events
WHERE json_valid(value) AND json_type(value) = 'OBJECT'
  AND json_type(value, '$.source') = 'OBJECT'
  AND json_extract_string(value, '$.source.table') = 'order_info'
