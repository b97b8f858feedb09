-- Returns after more than 14 idle days.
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
steps AS (
  SELECT *, lag(event_date) OVER win AS prev_day, lag(tier) OVER win AS tier_before
  FROM history2 WINDOW win AS (PARTITION BY user_id, feature ORDER BY event_date)
)
SELECT user_id, feature, event_date AS returned_on, CAST(event_date - prev_day AS BIGINT) AS gap_days,
       tier_before, tier AS tier_after
FROM steps WHERE event_date - prev_day > 14
