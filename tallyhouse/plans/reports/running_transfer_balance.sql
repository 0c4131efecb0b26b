SELECT operation_id, account_id, signed_amt, running_amt FROM signed_transfers
