SELECT transaction_id, rule, severity, received_at FROM exceptions
