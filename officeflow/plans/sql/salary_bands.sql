SELECT id, name, position, department, salary,
       CASE WHEN salary < 70000 THEN 'Низкая' WHEN salary < 85000 THEN 'Средняя' ELSE 'Высокая' END
         AS salary_category
FROM staff
