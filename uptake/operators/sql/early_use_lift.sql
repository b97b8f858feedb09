-- Power-user rates of early versus late trial adopters.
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
stats AS (
  SELECT user_id, feature,
         CAST(count(*) AS BIGINT) AS total_uses,
         CAST(count(DISTINCT event_date) AS BIGINT) AS active_days,
         CAST(count(DISTINCT week_start) AS BIGINT) AS active_weeks,
         min(event_date) AS first_use_date,
         max(event_date) AS last_use_date,
         CAST(max(event_date) - min(event_date) AS BIGINT) AS engagement_span_days
  FROM uses GROUP BY user_id, feature
),
tiered AS (
  SELECT *, CASE WHEN total_uses < 3 THEN 'first_use'
       WHEN total_uses <= 9 OR active_weeks < 3 THEN 'occasional'
       WHEN total_uses <= 24 THEN 'regular'
       WHEN active_weeks >= 5 THEN 'power_user'
       ELSE 'occasional' END AS adoption_tier,
         CAST(CASE WHEN total_uses < 3 THEN 1
       WHEN total_uses <= 9 OR active_weeks < 3 THEN 2
       WHEN total_uses <= 24 THEN 3
       WHEN active_weeks >= 5 THEN 4
       ELSE 2 END AS BIGINT) AS tier_rank
  FROM stats
),
typed_users AS (
  SELECT user_id, user_type,
         CASE WHEN regexp_full_match(trim(signup_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(trim(signup_date, ' '), '%Y-%m-%d') AS DATE) END AS signup_date
  FROM app_users
),
users AS (
  SELECT user_id, user_type, signup_date FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY signup_date ASC NULLS LAST, user_type ASC NULLS LAST) AS rn
    FROM typed_users) WHERE rn = 1
),
segmented AS (
  SELECT t.user_id, t.feature, t.total_uses, t.active_weeks, t.first_use_date, t.adoption_tier, t.tier_rank,
         coalesce(u.user_type, 'unknown') AS user_type
  FROM tiered t LEFT JOIN users u ON u.user_id = t.user_id
),
lags AS (
  SELECT s.feature, s.tier_rank, s.first_use_date - u.signup_date AS lag_days
  FROM segmented s JOIN users u ON u.user_id = s.user_id
  WHERE s.user_type = 'trial' AND u.signup_date IS NOT NULL AND s.first_use_date - u.signup_date >= 0
)
SELECT feature,
       CAST(count(*) FILTER (WHERE lag_days < 14) AS BIGINT) AS early_users,
       CAST(count(*) FILTER (WHERE lag_days < 14 AND tier_rank = 4) AS BIGINT) AS early_power,
       CAST(round(100.0 * count(*) FILTER (WHERE lag_days < 14 AND tier_rank = 4) / nullif(count(*) FILTER (WHERE lag_days < 14), 0), 1) AS DOUBLE) AS early_power_pct,
       CAST(count(*) FILTER (WHERE lag_days >= 14) AS BIGINT) AS late_users,
       CAST(count(*) FILTER (WHERE lag_days >= 14 AND tier_rank = 4) AS BIGINT) AS late_power,
       CAST(round(100.0 * count(*) FILTER (WHERE lag_days >= 14 AND tier_rank = 4) / nullif(count(*) FILTER (WHERE lag_days >= 14), 0), 1) AS DOUBLE) AS late_power_pct
FROM lags GROUP BY feature
