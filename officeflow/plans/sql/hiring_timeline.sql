SELECT hire_date, count(*) AS hire_count FROM staff GROUP BY hire_date
