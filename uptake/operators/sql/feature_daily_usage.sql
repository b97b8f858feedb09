-- Daily uses, users and first-time users per feature.
WITH valid AS (
  SELECT user_id, feature, event_type, try_strptime(trim(event_time, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') AS event_time
  FROM feature_events
  WHERE user_id IS NOT NULL AND feature IS NOT NULL AND (event_time IS NOT NULL AND regexp_full_match(trim(event_time, ' ' || chr(9)), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(trim(event_time, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') IS NOT NULL)
),
uses AS (
  SELECT user_id, feature, CAST(event_time AS DATE) AS event_date,
         CAST(date_trunc('week', CAST(event_time AS DATE)) AS DATE) AS week_start, event_time
  FROM valid
),
firsts AS (SELECT user_id, feature, min(event_date) AS first_date FROM uses GROUP BY user_id, feature)
SELECT u.feature, u.event_date, CAST(count(*) AS BIGINT) AS uses, CAST(count(DISTINCT u.user_id) AS BIGINT) AS users,
       CAST(count(DISTINCT CASE WHEN f.first_date = u.event_date THEN u.user_id END) AS BIGINT) AS new_users
FROM uses u JOIN firsts f ON f.user_id = u.user_id AND f.feature = u.feature
GROUP BY u.feature, u.event_date
