SELECT full_name AS trader, verified_flg, frozen_flg, status_code FROM open_client_statuses JOIN names USING (client_id)
