WITH fields AS (
    SELECT line_id, [nullif(field, '') FOR field IN string_split(line, ';')] AS f
    FROM contract_export
    WHERE line <> '' AND split_part(line, ';', 1) <> 'id'
),
typed AS (
    SELECT line_id, f,
           [try_cast(regexp_extract(field, '^-?[0-9]+$') AS BIGINT) FOR field IN f] AS numbers,
           [try_cast(regexp_extract(field, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) FOR field IN f]
               AS dates
    FROM fields
),
checked AS (
    SELECT *,
           CASE WHEN len(f) <> 10 THEN 'field_count'
                WHEN f[1] IS NULL THEN 'missing_id'
                WHEN list_count(list_select(numbers, [1, 2, 8, 9]))
                         < list_count(list_select(f, [1, 2, 8, 9]))
                     OR numbers[9] NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_integer'
                WHEN list_count(dates[3:4]) < list_count(f[3:4])
                     OR list_min(dates[3:4]) < DATE '0001-01-01' THEN 'bad_date'
                WHEN f[10] NOT IN ('t', 'f') THEN 'bad_boolean' END AS reject_reason
    FROM typed
)
SELECT line_id, numbers[1] AS id, numbers[2] AS partner_id, dates[3] AS sign_date,
       dates[4] AS consent_date, f[5] AS consent_option, f[6] AS consent_status,
       f[7] AS service_version, numbers[8] AS state_id, numbers[9]::INT AS employee_count,
       f[10] = 't' AS is_mandatory, reject_reason
FROM checked
WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT line_id, reject_reason FROM checked WHERE reject_reason IS NOT NULL
