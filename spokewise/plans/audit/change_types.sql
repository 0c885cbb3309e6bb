SELECT id, name
FROM change_type
