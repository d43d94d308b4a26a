SELECT count(*) FILTER (WHERE NOT coalesce(salary < 85000, false)) AS high_count,
       count(*) FILTER (WHERE salary >= 70000 AND salary < 85000) AS medium_count,
       count(*) FILTER (WHERE salary < 70000) AS low_count
FROM staff
