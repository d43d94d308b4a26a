SELECT department, avg(salary) AS avg_salary, count(*) AS count,
       coalesce(printf('%.0f', avg(salary)), 'None') AS label
FROM staff GROUP BY department
