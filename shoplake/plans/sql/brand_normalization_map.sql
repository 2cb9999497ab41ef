WITH raw AS (
  SELECT brand AS raw_brand, COUNT(*) AS n_rows FROM shop_events
  WHERE brand IS NOT NULL GROUP BY brand
), keyed AS (
  SELECT raw_brand, n_rows,
         NULLIF(lower(regexp_replace(regexp_replace(nfc_normalize(raw_brand), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '') AS brand_key
  FROM raw
)
SELECT raw_brand, brand_key, n_rows,
       CASE WHEN brand_key IS NULL THEN 1 ELSE COUNT(*) OVER (PARTITION BY brand_key) END AS variants
FROM keyed
