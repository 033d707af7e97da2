-- Products whose total stock is below 10.
WITH t AS (
    SELECT p.product_id, p.product_name, p.unit_of_measure,
        CAST(COALESCE((SELECT sum(quantity) FROM stock_balances s WHERE s.product_id = p.product_id), 0) AS BIGINT) AS total_stock
    FROM products p
)
SELECT product_id, product_name, unit_of_measure, total_stock, CAST(10 AS BIGINT) AS low_stock_limit,
    CASE WHEN total_stock = 0 THEN 'OUT OF STOCK' ELSE 'LOW STOCK' END AS stock_status
FROM t WHERE total_stock < 10
