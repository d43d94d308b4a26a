SELECT id, name, position, department, salary, hire_date FROM staff
WHERE id NOT IN (SELECT staff_id FROM staff_removals)
