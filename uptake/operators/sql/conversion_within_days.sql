-- Trial pairs reaching power user within 30 days of first use.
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
daily AS (
  SELECT user_id, feature, event_date, CAST(count(*) AS BIGINT) AS daily_uses
  FROM uses GROUP BY user_id, feature, event_date
),
hist_base AS (
  SELECT d.user_id, d.feature, d.event_date,
         CAST(sum(d.daily_uses) OVER (PARTITION BY d.user_id, d.feature ORDER BY d.event_date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_uses,
         (SELECT CAST(count(DISTINCT u.week_start) AS BIGINT) FROM uses u
           WHERE u.user_id = d.user_id AND u.feature = d.feature AND u.event_date <= d.event_date) AS running_weeks
  FROM daily d
),
history AS (
  SELECT *, CASE WHEN running_uses < 3 THEN 'first_use'
       WHEN running_uses <= 9 OR running_weeks < 3 THEN 'occasional'
       WHEN running_uses <= 24 THEN 'regular'
       WHEN running_weeks >= 5 THEN 'power_user'
       ELSE 'occasional' END AS tier,
         CAST(CASE WHEN running_uses < 3 THEN 1
       WHEN running_uses <= 9 OR running_weeks < 3 THEN 2
       WHEN running_uses <= 24 THEN 3
       WHEN running_weeks >= 5 THEN 4
       ELSE 2 END AS BIGINT) AS tier_rank
  FROM hist_base
),
history2 AS (
  SELECT *, lag(tier) OVER (PARTITION BY user_id, feature ORDER BY event_date) AS previous_tier FROM history
),
ttt AS (
  SELECT user_id, feature, min(event_date) AS first_use_date,
         min(CASE WHEN tier_rank >= 2 THEN event_date END) AS occasional_date,
         min(CASE WHEN tier_rank >= 3 THEN event_date END) AS regular_date,
         min(CASE WHEN tier_rank >= 4 THEN event_date END) AS power_user_date
  FROM history GROUP BY user_id, feature
),
ttt2 AS (
  SELECT *, CAST(occasional_date - first_use_date AS BIGINT) AS days_to_occasional,
         CAST(regular_date - first_use_date AS BIGINT) AS days_to_regular,
         CAST(power_user_date - first_use_date AS BIGINT) AS days_to_power_user
  FROM ttt
),
reached AS (
  SELECT user_id, feature, 'occasional' AS tier, days_to_occasional AS days FROM ttt2 WHERE days_to_occasional IS NOT NULL
  UNION ALL
  SELECT user_id, feature, 'regular', days_to_regular FROM ttt2 WHERE days_to_regular IS NOT NULL
  UNION ALL
  SELECT user_id, feature, 'power_user', days_to_power_user FROM ttt2 WHERE days_to_power_user IS NOT NULL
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
)
SELECT s.feature, CAST(count(*) AS BIGINT) AS trial_users,
       CAST(count(*) FILTER (WHERE t.power_user_date - t.first_use_date BETWEEN 0 AND 29) AS BIGINT) AS converted,
       CAST(round(100.0 * count(*) FILTER (WHERE t.power_user_date - t.first_use_date BETWEEN 0 AND 29) / count(*), 1) AS DOUBLE) AS conversion_pct
FROM segmented s JOIN ttt2 t ON t.user_id = s.user_id AND t.feature = s.feature
WHERE s.user_type = 'trial' GROUP BY s.feature
