-- Users whose first event was in each feature.
WITH valid AS (
  SELECT user_id, feature, event_type, try_strptime(trim(event_time, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') AS event_time
  FROM feature_events
  WHERE user_id IS NOT NULL AND feature IS NOT NULL AND (event_time IS NOT NULL AND regexp_full_match(trim(event_time, ' ' || chr(9)), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(trim(event_time, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') IS NOT NULL)
),
firsts AS (SELECT user_id, feature, min(event_time) AS t FROM valid GROUP BY user_id, feature),
user_first AS (SELECT user_id, min(t) AS t FROM firsts GROUP BY user_id)
SELECT f.feature, CAST(count(*) AS BIGINT) AS entering_users,
       CAST(round(100.0 * count(*) / (SELECT count(*) FROM user_first), 1) AS DOUBLE) AS pct_of_users
FROM firsts f JOIN user_first u ON u.user_id = f.user_id AND u.t = f.t
GROUP BY f.feature
