WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, user_session, event_time, event_type, product_id
    ORDER BY received_at) AS rn
  FROM shop_events
), ev AS (
  SELECT * EXCLUDE (rn, event_type),
         replace(lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')), '-', '_') AS event_type,
         timezone('UTC', event_time) AS et
  FROM ranked WHERE rn = 1
)
, act AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', et) AS DATE) AS week FROM ev WHERE user_id IS NOT NULL
), first AS (SELECT user_id, MIN(week) AS cohort_week FROM act GROUP BY user_id),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_users FROM first GROUP BY cohort_week)
SELECT f.cohort_week, CAST((a.week - f.cohort_week) // 7 AS INTEGER) AS week_offset,
       s.cohort_users, COUNT(*) AS active_users,
       CAST(COUNT(*) AS DOUBLE) / s.cohort_users AS retention
FROM act a JOIN first f USING (user_id) JOIN sizes s USING (cohort_week)
GROUP BY f.cohort_week, week_offset, s.cohort_users
