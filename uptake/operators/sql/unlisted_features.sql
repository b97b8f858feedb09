-- Feature values of valid events that are not catalog features.
WITH valid AS (
  SELECT user_id, feature, event_type, try_strptime(trim(event_time, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') AS event_time
  FROM feature_events
  WHERE user_id IS NOT NULL AND feature IS NOT NULL AND (event_time IS NOT NULL AND regexp_full_match(trim(event_time, ' ' || chr(9)), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(trim(event_time, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') IS NOT NULL)
)
SELECT feature, CAST(count(*) AS BIGINT) AS event_rows, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM valid v WHERE NOT EXISTS (SELECT 1 FROM feature_catalog c WHERE c.feature = v.feature)
GROUP BY feature
