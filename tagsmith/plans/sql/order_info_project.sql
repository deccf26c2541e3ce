-- Typed order headers with the day part of create_time (UTC).
WITH r AS (
  SELECT msg_id,
         COALESCE(TRY_CAST(json_extract_string(value, '$.ts_ms') AS BIGINT), 0) AS ts_ms,
         json_extract_string(value, '$.after.id') AS id,
         json_extract_string(value, '$.after.user_id') AS uid,
         json_extract_string(value, '$.after.consignee') AS consignee,
         COALESCE(TRY_CAST(json_extract_string(value, '$.after.create_time') AS BIGINT), 0) AS create_time,
         TRY_CAST(json_extract_string(value, '$.after.original_total_amount') AS DECIMAL(16,2)) AS original_total_amount,
         TRY_CAST(json_extract_string(value, '$.after.total_amount') AS DECIMAL(16,2)) AS total_amount,
         COALESCE(TRY_CAST(json_extract_string(value, '$.after.province_id') AS BIGINT), 0) AS province_id
  FROM cdc_events
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_type(value, '$.source') = 'OBJECT'
    AND json_extract_string(value, '$.source.table') = 'order_info'
    AND json_type(value, '$.after') = 'OBJECT'
)
SELECT *, CASE
    WHEN h <= 5 THEN '凌晨' WHEN h <= 8 THEN '早晨' WHEN h <= 11 THEN '上午' WHEN h <= 13 THEN '中午'
    WHEN h <= 17 THEN '下午' WHEN h <= 21 THEN '晚上' ELSE '夜间' END AS pay_time_slot
FROM (SELECT *, CAST(((create_time // 3600000) % 24 + 24) % 24 AS INTEGER) AS h FROM r WHERE id IS NOT NULL AND id <> '')
