-- Current products as text cells under family f1, one per non-null field.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id
                                                ORDER BY update_time DESC, msg_offset DESC) AS rn
                   FROM product_changes)
    WHERE rn = 1 AND op <> 'd'
),
cells AS (
    SELECT CAST(product_id AS VARCHAR) AS rowkey, 'product_name' AS qualifier, product_name AS cell_value FROM cur
    UNION ALL SELECT CAST(product_id AS VARCHAR), 'description', description FROM cur
    UNION ALL SELECT CAST(product_id AS VARCHAR), 'weight', CAST(weight AS VARCHAR) FROM cur
    UNION ALL SELECT CAST(product_id AS VARCHAR), 'price', CAST(price AS VARCHAR) FROM cur
    UNION ALL SELECT CAST(product_id AS VARCHAR), 'currency', currency FROM cur
    UNION ALL SELECT CAST(product_id AS VARCHAR), 'update_time',
                     strftime(timezone('UTC', update_time), '%Y-%m-%d %H:%M:%S.%g') FROM cur
)
SELECT rowkey, 'f1' AS family, qualifier, cell_value FROM cells WHERE cell_value IS NOT NULL
