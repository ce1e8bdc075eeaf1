WITH managers (manager_id, manager_first_name, manager_last_name) AS (
    SELECT staff_id, first_name, last_name FROM staffs
)
SELECT staff_id, first_name, last_name,
       ifnull(phone, 'Unknown') AS phone, ifnull(email, 'Unknown') AS email,
       active <> 0 AS active, manager_id, manager_first_name, manager_last_name
FROM staffs LEFT JOIN managers USING (manager_id)
