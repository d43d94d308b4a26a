SELECT row_number() OVER (ORDER BY id) AS row_number, id, name, position, department, salary, hire_date
FROM staff
