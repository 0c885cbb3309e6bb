SELECT * FROM contract_now
