WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, user_session, event_time, event_type, product_id
    ORDER BY received_at, category_code NULLS FIRST, price NULLS FIRST) AS rn
  FROM shop_events
), ev AS (
  SELECT * EXCLUDE (rn, event_type),
         replace(lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')), '-', '_') AS event_type,
         timezone('UTC', event_time) AS et
  FROM ranked WHERE rn = 1
)
SELECT CAST(CASE GROUPING(level1, level2) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS "grouping",
       level1, level2, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       COALESCE(SUM(price) FILTER (WHERE event_type = 'purchase'), 0) AS revenue
FROM (SELECT split_part(category_code, '.', 1) AS level1,
             CASE WHEN category_code IS NULL THEN NULL
                  WHEN strlen(category_code) - strlen(replace(category_code, '.', '')) >= 2
                  THEN split_part(category_code, '.', 1) || '.' || split_part(category_code, '.', 2)
                  ELSE category_code END AS level2,
             event_type, price FROM ev)
GROUP BY ROLLUP (level1, level2)
