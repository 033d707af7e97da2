-- Total stock per product over all sites, 0 when none.
SELECT p.product_id, p.product_name, p.unit_of_measure,
    CAST(COALESCE((SELECT sum(quantity) FROM stock_balances s WHERE s.product_id = p.product_id), 0) AS BIGINT) AS total_stock
FROM products p
