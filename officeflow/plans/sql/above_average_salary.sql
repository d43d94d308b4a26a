SELECT row_number() OVER (ORDER BY salary DESC, id) AS rank, id, name, position, salary
FROM staff
WHERE salary > (SELECT avg(salary) FROM staff)
