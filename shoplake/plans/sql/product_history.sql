-- Runs of equal states in each product's priced events, by time.
WITH states AS (
    SELECT product_id, event_time, category_id, category_code, price,
           nullif(regexp_replace(lower(regexp_replace(nfc_normalize(brand), '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g'), '') AS brand
    FROM shop_events
    WHERE price > 0
), instants AS (
    SELECT * FROM states
    QUALIFY row_number() OVER (PARTITION BY product_id, event_time
                               ORDER BY price, category_id, category_code NULLS FIRST, brand NULLS FIRST) = 1
), starts AS (
    SELECT *, (price, category_id, coalesce(category_code, chr(1)), coalesce(brand, chr(1))) AS state
    FROM instants
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY event_time)
)
SELECT product_id, category_id, category_code, brand, price, event_time AS valid_from,
       lead(event_time) OVER (PARTITION BY product_id ORDER BY event_time) AS valid_to,
       lead(event_time) OVER (PARTITION BY product_id ORDER BY event_time) IS NULL AS is_current
FROM starts
