-- One typed row per user of the raw account export.
WITH typed_users AS (
  SELECT user_id, user_type,
         CASE WHEN regexp_full_match(trim(signup_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(trim(signup_date, ' '), '%Y-%m-%d') AS DATE) END AS signup_date
  FROM app_users
),
users AS (
  SELECT user_id, user_type, signup_date FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY signup_date ASC NULLS LAST, user_type ASC NULLS LAST) AS rn
    FROM typed_users) WHERE rn = 1
)
SELECT user_id, user_type, signup_date FROM users
