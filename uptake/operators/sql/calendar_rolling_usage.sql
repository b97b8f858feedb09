-- Moving means over calendar windows, days without use counting as zero.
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
firsts AS (SELECT user_id, feature, min(event_date) AS first_date FROM daily GROUP BY user_id, feature)
SELECT d.user_id, d.feature, d.event_date, d.daily_uses,
       round((SELECT sum(x.daily_uses) FROM daily x WHERE x.user_id = d.user_id AND x.feature = d.feature
               AND x.event_date BETWEEN d.event_date - 2 AND d.event_date) / least(3, d.event_date - f.first_date + 1), 2) AS calendar_3day_avg,
       round((SELECT sum(x.daily_uses) FROM daily x WHERE x.user_id = d.user_id AND x.feature = d.feature
               AND x.event_date BETWEEN d.event_date - 6 AND d.event_date) / least(7, d.event_date - f.first_date + 1), 2) AS calendar_7day_avg,
       round((SELECT sum(x.daily_uses) FROM daily x WHERE x.user_id = d.user_id AND x.feature = d.feature
               AND x.event_date BETWEEN d.event_date - 13 AND d.event_date) / least(14, d.event_date - f.first_date + 1), 2) AS calendar_14day_avg
FROM daily d JOIN firsts f ON f.user_id = d.user_id AND f.feature = d.feature
