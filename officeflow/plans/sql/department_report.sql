SELECT row_number() OVER (ORDER BY avg(salary) DESC NULLS LAST, department ASC NULLS LAST) AS rank,
       department, count(*) AS total_employees, min(salary) AS min_salary,
       max(salary) AS max_salary, avg(salary) AS avg_salary
FROM staff GROUP BY department
