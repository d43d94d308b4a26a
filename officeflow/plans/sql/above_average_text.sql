SELECT row_number() OVER (ORDER BY salary DESC, id) AS rank, id,
       coalesce(name, 'None') || ' - ' || coalesce(position, 'None') || ' - '
       || printf('%.2f', salary) || ' руб.' AS line
FROM staff
WHERE salary > (SELECT avg(salary) FROM staff)
