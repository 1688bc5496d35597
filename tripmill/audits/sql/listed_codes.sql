-- The members of the three dictionaries, by the column that uses them.
SELECT 'vendor_id' AS column_name, vendor_id AS code FROM vendor_codes
UNION ALL SELECT 'payment_type_id', payment_type_id FROM payment_types
UNION ALL SELECT 'rate_code_id', rate_code_id FROM rate_codes
