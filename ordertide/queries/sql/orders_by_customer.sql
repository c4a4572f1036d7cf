SELECT * FROM warehouse_orders WHERE customer_id = 'CUSTOMER-1'
