SELECT 20210623 AS date_id, * FROM stocks
