SELECT order_id, order_status_code FROM open_order_statuses
