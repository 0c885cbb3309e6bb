WITH all_rows AS (
    SELECT 'contract' AS table_name, id, [UNPACK(COLUMNS(*)::TEXT)] AS cells FROM contract
    UNION ALL SELECT 'leasing', id, [UNPACK(COLUMNS(*)::TEXT)] FROM leasing
    UNION ALL SELECT 'partner', id, [UNPACK(COLUMNS(*)::TEXT)] FROM partner
    UNION ALL SELECT 'config', id, [UNPACK(COLUMNS(*)::TEXT)] FROM config
    UNION ALL SELECT 'change_type', id, [UNPACK(COLUMNS(*)::TEXT)] FROM change_type
)
SELECT table_name, count(cells) AS row_count, count(DISTINCT id) AS distinct_ids,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
       min(id) AS min_id, max(id) AS max_id
FROM unnest(['contract', 'leasing', 'partner', 'config', 'change_type']) AS loaded(table_name)
LEFT JOIN all_rows USING (table_name)
GROUP BY ALL
