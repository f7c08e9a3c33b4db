"""The star schema: date, account and merchant dimensions and the transaction fact table."""
