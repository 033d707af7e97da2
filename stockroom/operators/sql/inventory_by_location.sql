-- Stock rows of known products and locations with names and the location's storage type.
SELECT s.inventory_id, s.site_id, p.product_name, l.location_code, l.zone,
    CASE WHEN l.is_refrigerated = 'Y' THEN 'REFRIGERATED' ELSE 'DRY' END AS storage_type, s.quantity
FROM stock_balances s JOIN products p ON p.product_id = s.product_id
JOIN storage_locations l ON l.location_id = s.location_id
