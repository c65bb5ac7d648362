SELECT object_key, line_no, stored_price AS unit_price, stored_total AS total_amount
FROM classified WHERE reject_reason IS NULL
