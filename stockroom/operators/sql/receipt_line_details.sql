-- Receipt lines of known receipts and products, with product name and receipt status.
SELECT rl.receipt_line_id, rl.receipt_id, rl.site_id, rl.product_id, p.product_name, rl.quantity, r.status
FROM receipt_lines rl JOIN receipts r ON r.receipt_id = rl.receipt_id
JOIN products p ON p.product_id = rl.product_id
