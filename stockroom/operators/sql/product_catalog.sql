-- Products with storage type REFRIGERATED for flag exactly Y, DRY otherwise.
SELECT product_id, product_name,
    CASE WHEN requires_refrigeration = 'Y' THEN 'REFRIGERATED' ELSE 'DRY' END AS storage_type, unit_of_measure
FROM products
