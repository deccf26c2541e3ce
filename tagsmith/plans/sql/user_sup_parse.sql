-- Typed user_info_sup_msg change rows with measurements as sent.
SELECT msg_id,
       TRY_CAST(json_extract_string(value, '$.after.uid') AS BIGINT) AS uid,
       json_extract_string(value, '$.after.gender') AS gender,
       json_extract_string(value, '$.after.height') AS height,
       json_extract_string(value, '$.after.unit_height') AS unit_height,
       json_extract_string(value, '$.after.weight') AS weight,
       json_extract_string(value, '$.after.unit_weight') AS unit_weight,
       COALESCE(TRY_CAST(json_extract_string(value, '$.ts_ms') AS BIGINT), epoch_ms(kafka_ts)) AS ts
FROM cdc_events
WHERE json_valid(value) AND json_type(value) = 'OBJECT'
  AND json_type(value, '$.source') = 'OBJECT'
  AND json_extract_string(value, '$.source.table') = 'user_info_sup_msg'
  AND json_type(value, '$.after') = 'OBJECT'
  AND TRY_CAST(json_extract_string(value, '$.after.uid') AS BIGINT) IS NOT NULL
