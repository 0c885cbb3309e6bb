SELECT l.name AS lease_name, change_type_id,
       (SELECT name FROM change_type WHERE id = change_type_id) AS change_type_name,
       changed, config_name AS package_name, partner.name AS employer, sign_date, create_date,
       epoch_us(create_date) - epoch_us(sign_date::TIMESTAMP) AS micros_since_sign,
       service_start,
       (create_date::DATE - service_start)::INT AS days_since_service_start
FROM new_leases l
JOIN partner ON partner.id = partner_id
WHERE is_old_package AND days_since_service_start <> 0
