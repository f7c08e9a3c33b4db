SELECT * FROM merchant_members
