SELECT * FROM account_members
