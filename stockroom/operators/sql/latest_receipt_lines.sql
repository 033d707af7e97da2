-- Per site, the lines of the receipt with the largest id.
SELECT rl.receipt_line_id, rl.receipt_id, rl.site_id, rl.product_id, p.product_name, rl.quantity
FROM receipt_lines rl LEFT JOIN products p ON p.product_id = rl.product_id
WHERE rl.receipt_id IN (SELECT max(receipt_id) FROM receipts GROUP BY site_id)
