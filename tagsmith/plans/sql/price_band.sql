-- Spend band of each order header (null total counts as 0; exactly 1000 is high).
WITH r AS (
  SELECT msg_id, TRY_CAST(json_extract_string(value, '$.after.total_amount') AS DECIMAL(16,2)) AS total_amount
  FROM cdc_events
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.source') = 'OBJECT'
    AND json_extract_string(value, '$.source.table') = 'order_info' AND json_type(value, '$.after') = 'OBJECT'
    AND COALESCE(json_extract_string(value, '$.after.id'), '') <> ''
)
SELECT msg_id, total_amount, CASE
    WHEN COALESCE(total_amount, 0) < 1000 THEN 'low'
    WHEN COALESCE(total_amount, 0) > 1000 AND COALESCE(total_amount, 0) < 4000 THEN 'mid'
    ELSE 'high' END AS band
FROM r
