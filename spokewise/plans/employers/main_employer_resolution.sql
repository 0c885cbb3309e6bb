-- Groups are walked down from their main employers. What is never reached hangs on a loop.
WITH RECURSIVE members AS (
    SELECT id, id AS main_id, name AS main_name, 0 AS depth
    FROM partner
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM partner)
    UNION ALL
    SELECT partner.id, main_id, main_name, depth + 1
    FROM members
    JOIN partner ON parent_id = members.id
)
SELECT id AS partner_id, main_id, main_name, depth, main_id IS NULL AS in_loop
FROM partner
LEFT JOIN members USING (id)
