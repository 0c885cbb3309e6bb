SELECT consent_option, consent_status, service_version, consent_date, sign_date
FROM existing_contracts
