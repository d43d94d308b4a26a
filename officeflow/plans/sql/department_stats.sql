SELECT department, count(*) AS count, avg(salary) AS avg_salary FROM staff GROUP BY department
