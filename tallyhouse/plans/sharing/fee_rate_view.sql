SELECT status_nm AS name, try_cast(fee_rate::VARCHAR AS DECIMAL(3, 2)) || '%' AS fee FROM fee_rates
