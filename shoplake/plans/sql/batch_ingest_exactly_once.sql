SELECT batch_id, attempt, row_no, event_time, event_type, product_id, category_id,
       category_code, brand, price, user_id, user_session
FROM event_batches
WHERE (batch_id, attempt) IN (SELECT batch_id, MAX(attempt) FROM event_batches GROUP BY batch_id)
