WITH t AS (
  SELECT id, coalesce(trim(regexp_replace(nfc_normalize(name), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS name,
         nullif(trim(regexp_replace(nfc_normalize(position), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS position,
         nullif(trim(regexp_replace(nfc_normalize(department), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS department, salary,
         nullif(trim(regexp_replace(nfc_normalize(hire_date), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS hire_date
  FROM staff),
spelling AS (
  SELECT DISTINCT ON (lower(department)) lower(department) AS folded, department
  FROM (SELECT department, count(*) AS n FROM t WHERE department IS NOT NULL GROUP BY department)
  ORDER BY lower(department), n DESC, department)
SELECT t.id, t.name, t.position, s.department, t.salary,
       CASE WHEN regexp_full_match(hire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN hire_date
            WHEN regexp_full_match(hire_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
              THEN coalesce(strftime(try_strptime(hire_date, '%d.%m.%Y'), '%Y-%m-%d'), hire_date)
            ELSE hire_date END AS hire_date
FROM t LEFT JOIN spelling s ON s.folded = lower(t.department)
