-- Defect counts of one load of the raw exports, one row per check.
WITH valid AS (
  SELECT user_id, feature, event_type, try_strptime(trim(event_time, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') AS event_time
  FROM feature_events
  WHERE user_id IS NOT NULL AND feature IS NOT NULL AND (event_time IS NOT NULL AND regexp_full_match(trim(event_time, ' ' || chr(9)), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(trim(event_time, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') IS NOT NULL)
),
classified AS (
  SELECT CASE WHEN user_id IS NULL THEN 'null_user' WHEN feature IS NULL THEN 'null_feature'
              WHEN NOT coalesce((event_time IS NOT NULL AND regexp_full_match(trim(event_time, ' ' || chr(9)), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(trim(event_time, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') IS NOT NULL), false) THEN 'bad_time' END AS reason
  FROM feature_events
)
SELECT 'input_rows' AS "check", CAST(count(*) AS BIGINT) AS rows FROM feature_events
UNION ALL SELECT 'valid_rows', CAST(count(*) AS BIGINT) FROM valid
UNION ALL SELECT 'null_user', CAST(count(*) AS BIGINT) FROM classified WHERE reason = 'null_user'
UNION ALL SELECT 'null_feature', CAST(count(*) AS BIGINT) FROM classified WHERE reason = 'null_feature'
UNION ALL SELECT 'bad_time', CAST(count(*) AS BIGINT) FROM classified WHERE reason = 'bad_time'
UNION ALL SELECT 'duplicate_rows', CAST((SELECT count(*) FROM valid) - (SELECT count(*) FROM (SELECT DISTINCT * FROM valid)) AS BIGINT)
UNION ALL SELECT 'unknown_user_rows', CAST(count(*) AS BIGINT) FROM valid v
          WHERE NOT EXISTS (SELECT 1 FROM app_users a WHERE a.user_id = v.user_id)
UNION ALL SELECT 'unlisted_feature_rows', CAST(count(*) AS BIGINT) FROM valid v
          WHERE NOT EXISTS (SELECT 1 FROM feature_catalog c WHERE c.feature = v.feature)
UNION ALL SELECT 'user_rows', CAST(count(*) AS BIGINT) FROM app_users
UNION ALL SELECT 'distinct_users', CAST(count(DISTINCT user_id) AS BIGINT) FROM app_users
UNION ALL SELECT 'conflicting_users', CAST(count(*) AS BIGINT) FROM (
  SELECT user_id FROM (SELECT DISTINCT user_id, user_type, signup_date FROM app_users) GROUP BY user_id HAVING count(*) > 1)
