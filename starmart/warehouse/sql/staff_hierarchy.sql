WITH RECURSIVE climb AS (
    SELECT staff_id, staff_id AS subordinate_id, manager_id, [staff_id] AS path FROM staffs
    UNION ALL
    SELECT boss.staff_id, climb.subordinate_id, boss.manager_id, list_append(path, boss.staff_id)
    FROM climb JOIN staffs AS boss ON boss.staff_id = climb.manager_id
    WHERE NOT list_contains(path, boss.staff_id)
)
SELECT staff_id, subordinate_id, (len(path) - 1)::INT AS depth FROM climb
