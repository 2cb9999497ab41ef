WITH a AS (
  SELECT batch_id, attempt, COUNT(*) AS n, COUNT(*) FILTER (WHERE price IS NULL) AS null_price
  FROM event_batches GROUP BY ALL
), c AS (
  SELECT batch_id, COUNT(*) AS attempts, MAX(attempt) AS chosen_attempt,
         arg_max(n, attempt) AS rows_kept, SUM(n) - arg_max(n, attempt) AS rows_dropped,
         arg_max(null_price, attempt) AS null_price_rows
  FROM a GROUP BY batch_id
), kept AS (
  SELECT b.* FROM event_batches b JOIN c ON b.batch_id = c.batch_id AND b.attempt = c.chosen_attempt
), rep AS (
  SELECT batch_id, COUNT(*) AS replayed_rows FROM kept k
  WHERE EXISTS (SELECT 1 FROM shop_events s
                WHERE s.event_time IS NOT DISTINCT FROM k.event_time
                  AND s.event_type IS NOT DISTINCT FROM k.event_type
                  AND s.product_id IS NOT DISTINCT FROM k.product_id
                  AND s.category_id IS NOT DISTINCT FROM k.category_id
                  AND s.category_code IS NOT DISTINCT FROM k.category_code
                  AND s.brand IS NOT DISTINCT FROM k.brand
                  AND s.price IS NOT DISTINCT FROM k.price
                  AND s.user_id IS NOT DISTINCT FROM k.user_id
                  AND s.user_session IS NOT DISTINCT FROM k.user_session)
  GROUP BY batch_id
)
SELECT c.batch_id, c.attempts, CAST(c.chosen_attempt AS INTEGER) AS chosen_attempt,
       c.rows_kept, c.rows_dropped, c.null_price_rows,
       COALESCE(rep.replayed_rows, 0) AS replayed_rows,
       EXISTS (SELECT 1 FROM a WHERE a.batch_id = c.batch_id AND a.attempt < c.chosen_attempt
                                 AND a.n < c.rows_kept) AS cut_off
FROM c LEFT JOIN rep USING (batch_id)
