-- One weight per user from cleaned readings: priority, newest, largest id; whole kg half up.
WITH b AS (
  SELECT reading_id, uid, ts, source, raw_value, unit,
         regexp_extract(raw_value, '(-?[0-9]+(\.[0-9]+)?)', 1) AS num
  FROM body_readings WHERE metric = 'weight'
), u AS (
  SELECT *, CASE WHEN unit IS NOT NULL THEN lower(trim(unit))
                 WHEN raw_value LIKE '%公斤%' THEN '公斤' WHEN raw_value LIKE '%斤%' THEN '斤'
                 WHEN lower(raw_value) LIKE '%kg%' THEN 'kg' END AS u
  FROM b WHERE num <> ''
), c AS (
  SELECT reading_id, uid, ts, source,
         CASE WHEN u = '斤' THEN CAST(num AS DOUBLE) * 0.5
              WHEN u IS NULL OR u IN ('kg', '公斤') THEN CAST(num AS DOUBLE) END AS kg
  FROM u
), k AS (SELECT * FROM c WHERE kg IS NOT NULL AND kg >= 30 AND kg <= 200)
SELECT uid, CAST(round(CAST(kg AS DECIMAL(20,6)), 0) AS INTEGER) AS kg, source, reading_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY
      CASE source WHEN 'device_sync' THEN 1.0 WHEN 'order_form' THEN 0.8 ELSE 0 END DESC, ts DESC, reading_id DESC) AS rn
  FROM k
) WHERE rn = 1
