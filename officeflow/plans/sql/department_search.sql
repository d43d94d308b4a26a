SELECT id, name, position, department, salary, hire_date FROM staff
WHERE translate(department, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%ops%'
