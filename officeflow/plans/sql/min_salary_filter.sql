SELECT id, name, position, department, salary, hire_date FROM staff WHERE salary >= 85000
