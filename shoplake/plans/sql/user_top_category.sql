WITH c AS (
  SELECT user_id, split_part(category_code, '.', 1) AS level1, COUNT(*) AS n
  FROM shop_events WHERE user_id IS NOT NULL AND category_code IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, level1) AS rk,
         SUM(n) OVER (PARTITION BY user_id) AS total FROM c
)
SELECT user_id, level1 AS top_level1, n AS events_in_top, CAST(n AS DOUBLE) / total AS share
FROM r WHERE rk = 1
