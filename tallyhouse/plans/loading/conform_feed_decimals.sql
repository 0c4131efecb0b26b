SELECT feed, feed_id, column_name, amount AS conformed, CASE
    WHEN NOT readable THEN 'unreadable'
    WHEN amount IS NULL THEN 'overflow'
    WHEN trim(regexp_replace(raw_text, '[eE].*|\D', '', 'g'), '0') = trim(regexp_replace(amount::VARCHAR, '\D', '', 'g'), '0')
        THEN 'exact'
    ELSE 'rounded' END AS verdict
FROM number_cells JOIN numbers USING (raw_text)
