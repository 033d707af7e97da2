-- Receipts with the date to the minute.
SELECT receipt_id, site_id, supplier_name, strftime(receipt_date, '%Y-%m-%d %H:%M') AS receipt_time, status
FROM receipts
