"""Reference SQL (DuckDB dialect) for the product catalogue queries."""

_ITEMS = """
WITH docs AS (
  SELECT doc_id, body FROM product_docs
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                  AND json_type(body, '$.products') = 'ARRAY' ELSE FALSE END
), items AS (
  SELECT doc_id, CAST(i - 1 AS INTEGER) AS item_index,
         json_extract(body, '$.products[' || (i - 1) || ']') AS item
  FROM docs, range(1, CAST(json_array_length(body, '$.products') AS BIGINT) + 1) t(i)
)
"""

BRAND_PRICES_SQL = _ITEMS + """
, picked AS (
  SELECT CASE WHEN json_extract(item, '$.brand') IS NULL THEN 'N/A'
              WHEN json_type(item, '$.brand') = 'NULL' THEN NULL
              ELSE json_extract_string(item, '$.brand') END AS brand,
         CASE WHEN json_type(item, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(json_extract_string(item, '$.price') AS DECIMAL(38,10))
              WHEN json_type(item, '$.price') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(item, '$.price'),
                                         '-?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(json_extract_string(item, '$.price') AS DECIMAL(38,10)) END AS price
  FROM items
)
SELECT brand, CAST(round(SUM(price) / COUNT(price), 2) AS DOUBLE) AS avg_price,
       COUNT(*) AS products
FROM picked GROUP BY brand
"""

PRODUCT_FIELDS_EXPORT_SQL = _ITEMS + """
SELECT doc_id, item_index,
       CASE WHEN json_extract(item, '$.brand') IS NULL THEN 'N/A'
            WHEN json_type(item, '$.brand') = 'NULL' THEN NULL
            ELSE json_extract_string(item, '$.brand') END AS brand,
       CASE WHEN json_extract(item, '$.price') IS NULL THEN 'N/A'
            WHEN json_type(item, '$.price') = 'NULL' THEN NULL
            WHEN json_type(item, '$.price') = 'DOUBLE'  -- numbers are written without trailing zeros
              THEN regexp_replace(json_extract_string(item, '$.price'), '\\.?0+$', '')
            ELSE json_extract_string(item, '$.price') END AS price
FROM items
"""

PRODUCT_DOCS_QUARANTINE_SQL = """
SELECT doc_id, fetched_at, body FROM product_docs
WHERE NOT COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                        AND json_type(body, '$.products') = 'ARRAY' ELSE FALSE END, FALSE)
"""

PRODUCT_FIELD_DRIFT_SQL = """
WITH records AS (
  SELECT CAST(date_trunc('month', fetched_at) AS DATE) AS month,
         unnest(CAST(json_extract(body, '$.products') AS JSON[])) AS item
  FROM product_docs
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                  AND json_type(body, '$.products') = 'ARRAY' ELSE FALSE END
), objects AS (SELECT * FROM records WHERE json_type(item) = 'OBJECT'
), months AS (SELECT month, lag(month) OVER (ORDER BY month) AS before FROM (SELECT DISTINCT month FROM objects)
), pairs AS (SELECT month, item, unnest(json_keys(item)) AS field FROM objects
), valued AS (
  SELECT month, field, CASE json_type(item, '$."' || field || '"')
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
           WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN NULL ELSE 'number' END AS kind FROM pairs
), seen AS (
  SELECT month, field, COUNT(*) AS products,
         COALESCE(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS types FROM valued GROUP BY month, field
), fields AS (
  SELECT month, field FROM seen UNION SELECT m.month, s.field FROM months m JOIN seen s ON s.month = m.before
)
SELECT f.month, f.field, COALESCE(s.products, 0) AS products, COALESCE(s.types, '') AS types,
       CASE WHEN s.field IS NULL THEN 'vanished' WHEN b.field IS NULL THEN 'new'
            WHEN s.types <> b.types AND s.types <> '' AND b.types <> '' THEN 'retyped' ELSE 'same' END AS change
FROM fields f JOIN months m ON m.month = f.month
LEFT JOIN seen s ON s.month = f.month AND s.field = f.field
LEFT JOIN seen b ON b.month = m.before AND b.field = f.field
"""
