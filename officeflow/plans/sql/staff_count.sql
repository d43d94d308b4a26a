SELECT count(*) AS employee_count FROM staff
