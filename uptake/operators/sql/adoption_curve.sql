-- Cumulative pairs reaching each level per feature and week.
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
levels AS (
  SELECT feature, 'first_use' AS level, first_use_date AS d FROM ttt2
  UNION ALL SELECT feature, 'occasional', occasional_date FROM ttt2 WHERE occasional_date IS NOT NULL
  UNION ALL SELECT feature, 'regular', regular_date FROM ttt2 WHERE regular_date IS NOT NULL
  UNION ALL SELECT feature, 'power_user', power_user_date FROM ttt2 WHERE power_user_date IS NOT NULL
),
spans AS (
  SELECT feature, CAST(date_trunc('week', min(event_date)) AS DATE) AS lo, CAST(date_trunc('week', max(event_date)) AS DATE) AS hi
  FROM uses GROUP BY feature
),
spine AS (
  SELECT s.feature, l.level, CAST(g.ws AS DATE) AS week_start
  FROM spans s,
       (VALUES ('first_use'), ('occasional'), ('regular'), ('power_user')) l(level),
       LATERAL (SELECT unnest(generate_series(CAST(s.lo AS TIMESTAMP), CAST(s.hi AS TIMESTAMP), INTERVAL 7 DAY)) AS ws) g
)
SELECT sp.feature, sp.level, sp.week_start,
       CAST((SELECT count(*) FROM levels lv WHERE lv.feature = sp.feature AND lv.level = sp.level
              AND lv.d <= sp.week_start + 6) AS BIGINT) AS cumulative_users
FROM spine sp
