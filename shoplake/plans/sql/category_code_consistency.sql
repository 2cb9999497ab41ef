WITH j AS (
  SELECT e.category_id, e.category_code, t.category_id IS NOT NULL AS in_tree,
         t.category_code AS tree_code,
         (t.category_id IS NULL OR e.category_code IS DISTINCT FROM t.category_code) AS mismatch
  FROM shop_events e LEFT JOIN category_tree t USING (category_id)
)
SELECT category_id, bool_or(in_tree) AS in_tree, MIN(tree_code) AS tree_code,
       COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE mismatch) AS n_mismatch,
       list_sort(list_distinct(list(category_code) FILTER (WHERE category_code IS NOT NULL))) AS codes_seen
FROM j GROUP BY category_id HAVING COUNT(*) FILTER (WHERE mismatch) > 0
