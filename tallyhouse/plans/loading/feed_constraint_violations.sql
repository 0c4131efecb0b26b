WITH cells AS (
    SELECT DISTINCT 'order_feed' AS feed, feed_id, column_name, raw_text FROM order_feed
    UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (order_type_code, order_amt, price_rate, order_dttm))
    UNION
    SELECT 'transfer_feed', feed_id, column_name, raw_text FROM transfer_feed
    UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (operation_code, operation_amt, external_wallet_no, operation_dttm))
    UNION
    SELECT 'status_feed', feed_id, column_name, raw_text
    FROM (SELECT * REPLACE (verified_flg::VARCHAR AS verified_flg, frozen_flg::VARCHAR AS frozen_flg) FROM status_feed)
    UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (verified_flg, frozen_flg, valid_from, valid_to))
)
SELECT feed, feed_id, column_name, violation, raw_text FROM (
    SELECT *, 'not_null' AS violation FROM cells WHERE raw_text IS NULL
    UNION ALL SELECT c.*, 'type' FROM number_cells c JOIN numbers USING (raw_text) WHERE amount IS NULL
    UNION ALL SELECT c.*, 'type' FROM time_cells c JOIN times USING (raw_text) WHERE parsed IS NULL
    UNION ALL SELECT *, 'too_long' FROM cells WHERE length(raw_text) > CASE column_name
        WHEN 'order_type_code' THEN 4 WHEN 'operation_code' THEN 13 WHEN 'external_wallet_no' THEN 100 END
    UNION ALL SELECT *, 'check' FROM cells WHERE CASE column_name
        WHEN 'order_type_code' THEN raw_text NOT IN ('BUY', 'SELL')
        WHEN 'operation_code' THEN raw_text NOT IN ('REPLENISHMENT', 'WITHDRAWAL') END
    UNION ALL SELECT c.*, 'check' FROM number_cells c JOIN numbers USING (raw_text) WHERE feed = 'order_feed' AND amount <= 0
)
