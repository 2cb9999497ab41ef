WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, user_session, event_time, event_type, product_id
    ORDER BY received_at, category_code NULLS FIRST) AS rn
  FROM shop_events
), ev AS (
  SELECT * EXCLUDE (rn, event_type),
         replace(lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')), '-', '_') AS event_type,
         timezone('UTC', event_time) AS et
  FROM ranked WHERE rn = 1
)
SELECT CAST(GROUPING(level1, event_type, month) AS INTEGER) AS grouping_id,
       level1, event_type, month, COUNT(*) AS events
FROM (SELECT split_part(category_code, '.', 1) AS level1, event_type,
             CAST(date_trunc('month', et) AS DATE) AS month FROM ev)
GROUP BY CUBE (level1, event_type, month)
