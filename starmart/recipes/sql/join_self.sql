SELECT person.staff_id, person.store_id, boss.store_id AS manager_store_id
FROM staffs AS person LEFT JOIN staffs AS boss ON boss.staff_id = person.manager_id
