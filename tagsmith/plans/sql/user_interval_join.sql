-- Profile x supplement pairs of one user within 30 minutes, bounds included.
WITH v AS (
  SELECT msg_id, value,
         COALESCE(TRY_CAST(json_extract_string(value, '$.ts_ms') AS BIGINT), epoch_ms(kafka_ts)) AS ts,
         json_extract_string(value, '$.source.table') AS tbl
  FROM cdc_events
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.source') = 'OBJECT'
    AND json_type(value, '$.after') = 'OBJECT'
), p AS (
  SELECT msg_id, TRY_CAST(json_extract_string(value, '$.after.id') AS BIGINT) AS id, ts,
         json_extract_string(value, '$.after.birthday') AS bt
  FROM v WHERE tbl = 'user_info'
), s AS (
  SELECT msg_id, TRY_CAST(json_extract_string(value, '$.after.uid') AS BIGINT) AS uid, ts
  FROM v WHERE tbl = 'user_info_sup_msg'
)
SELECT p.msg_id AS user_msg_id, s.msg_id AS sup_msg_id, p.id, p.ts AS user_ts, s.ts AS sup_ts
FROM p JOIN s ON p.id = s.uid AND abs(p.ts - s.ts) <= 1800000
WHERE p.id IS NOT NULL AND NOT (p.bt IS NOT NULL AND TRY_CAST(p.bt AS BIGINT) IS NULL)
