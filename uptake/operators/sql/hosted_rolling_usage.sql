-- Daily uses per pair with moving means over active days, on the warehouse events.
WITH valid AS (
  SELECT CAST(user_id AS VARCHAR) AS user_id, event_name AS feature, event_type, occurred_at AS event_time
  FROM product_events
  WHERE event_type = 'engagement' AND user_id IS NOT NULL AND event_name IS NOT NULL AND occurred_at IS NOT NULL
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
means AS (
  SELECT *, avg(daily_uses) OVER (win ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS m7,
         avg(daily_uses) OVER (win ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS m3,
         avg(daily_uses) OVER (win ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS m14,
         sum(daily_uses) OVER (win ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_uses,
         rank() OVER (PARTITION BY user_id, feature ORDER BY daily_uses DESC) AS daily_use_rank
  FROM daily WINDOW win AS (PARTITION BY user_id, feature ORDER BY event_date)
)
SELECT user_id, feature, event_date, daily_uses, round(m7, 2) AS rolling_7day_avg, round(m3, 2) AS rolling_3day_avg,
       round(m14, 2) AS rolling_14day_avg, CAST(cumulative_uses AS BIGINT) AS cumulative_uses,
       CAST(CASE WHEN daily_uses >= m7 THEN 1 ELSE 0 END AS BIGINT) AS above_rolling_avg,
       CAST(daily_use_rank AS BIGINT) AS daily_use_rank
FROM means
