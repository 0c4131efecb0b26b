SELECT feed, feed_id, column_name, raw_text, parsed FROM time_cells JOIN times USING (raw_text)
