WITH chain AS (
    SELECT subordinate_id AS person, staff_id AS superior, manager_id AS next_id
    FROM ${staff_hierarchy} JOIN staffs USING (staff_id)
), loop_members AS (SELECT person FROM chain WHERE next_id = person)
SELECT person AS staff_id, if(bool_or(next_id = person), 'in_loop', 'under_loop') AS problem,
       min(superior) AS cause_id
FROM chain WHERE superior IN (FROM loop_members)
GROUP BY person
UNION ALL
SELECT person, 'missing_manager', next_id FROM chain WHERE next_id NOT IN (SELECT staff_id FROM staffs)
