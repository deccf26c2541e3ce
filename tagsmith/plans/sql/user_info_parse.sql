-- Typed user_info change rows: integer after.id, birthday kept when > 0,
-- rows with a non-integer birthday dropped, time from ts_ms or arrival.
WITH v AS (
  SELECT msg_id, kafka_ts, value FROM cdc_events
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
), r AS (
  SELECT msg_id,
         TRY_CAST(json_extract_string(value, '$.after.id') AS BIGINT) AS id,
         json_extract_string(value, '$.after.login_name') AS login_name,
         json_extract_string(value, '$.after.name') AS name,
         json_extract_string(value, '$.after.phone_num') AS phone_num,
         json_extract_string(value, '$.after.email') AS email,
         json_extract_string(value, '$.after.birthday') AS birthday_text,
         TRY_CAST(json_extract_string(value, '$.after.birthday') AS BIGINT) AS birthday_int,
         json_extract_string(value, '$.after.gender') AS gender,
         COALESCE(TRY_CAST(json_extract_string(value, '$.ts_ms') AS BIGINT), epoch_ms(kafka_ts)) AS ts
  FROM v
  WHERE json_type(value, '$.source') = 'OBJECT'
    AND json_extract_string(value, '$.source.table') = 'user_info'
    AND json_type(value, '$.after') = 'OBJECT'
)
SELECT msg_id, id, login_name, name, phone_num, email,
       CASE WHEN birthday_int > 0 THEN birthday_int END AS birthday, gender, ts
FROM r
WHERE id IS NOT NULL AND NOT (birthday_text IS NOT NULL AND birthday_int IS NULL)
