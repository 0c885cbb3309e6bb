SELECT count(*) FILTER (consent_option = 'opt-out') AS opt_out_contracts
FROM existing_contracts
