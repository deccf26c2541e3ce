-- Set-aside messages per topic and first failing reason.
WITH m AS (
  SELECT 'cdc_events' AS source, value, 'source' AS member FROM cdc_events
  UNION ALL
  SELECT 'page_log', value, 'common' FROM page_log
), r AS (
  SELECT source, CASE
      WHEN value IS NULL THEN 'null'
      WHEN regexp_full_match(value, '\s*') THEN 'blank'
      WHEN NOT json_valid(value) THEN 'malformed'
      WHEN json_type(value) <> 'OBJECT' THEN 'not_object'
      WHEN COALESCE(json_type(value, '$.' || member), '') <> 'OBJECT' THEN 'no_' || member
    END AS reason
  FROM m
)
SELECT source, reason, count(*) AS n FROM r WHERE reason IS NOT NULL GROUP BY source, reason
