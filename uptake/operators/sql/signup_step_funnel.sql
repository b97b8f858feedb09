-- Accounts reaching each sign-up step, conversion and time from the start step.
WITH steps(step, step_number) AS (VALUES ('account_started', 1), ('email_entered', 2), ('profile_completed', 3), ('account_confirmed', 4)),
per_account AS (
  SELECT user_id, event_name AS step, min(occurred_at) AS first_at
  FROM product_events
  WHERE event_type = 'signup_flow' AND user_id IS NOT NULL AND occurred_at IS NOT NULL
    AND event_name IN ('account_started', 'email_entered', 'profile_completed', 'account_confirmed')
  GROUP BY user_id, event_name
),
starts AS (SELECT user_id, first_at AS started_at FROM per_account WHERE step = 'account_started'),
per_step AS (
  SELECT s.step, s.step_number, count(p.user_id) AS accounts,
         median((epoch(p.first_at) - epoch(st.started_at)) / 60.0) AS med
  FROM steps s LEFT JOIN per_account p ON s.step = p.step LEFT JOIN starts st ON st.user_id = p.user_id
  GROUP BY s.step, s.step_number
)
SELECT CAST(step_number AS BIGINT) AS step_number, step, CAST(accounts AS BIGINT) AS accounts,
       CAST(round(100.0 * accounts / nullif((SELECT accounts FROM per_step WHERE step_number = 1), 0), 1) AS DOUBLE) AS pct_of_started,
       CAST(round(100.0 * accounts / nullif(lag(accounts) OVER (ORDER BY step_number), 0), 1) AS DOUBLE) AS step_conversion_pct,
       CAST(round(med, 1) AS DOUBLE) AS median_minutes_from_start
FROM per_step
