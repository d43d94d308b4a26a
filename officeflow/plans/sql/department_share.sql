WITH c AS (SELECT department, count(*) AS count FROM staff GROUP BY department)
SELECT department, count, 100 * count / (SELECT sum(count) FROM c) AS share_pct,
       printf('%.1f', 100 * count / (SELECT sum(count) FROM c)) || '%' AS share_label
FROM c
