SELECT department, count(*) AS count FROM staff GROUP BY department
