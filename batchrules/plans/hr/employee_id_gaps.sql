-- Where employee ids break the step-of-ten walk from the smallest id.
WITH s AS (SELECT min(id_emp) AS first, count(*) AS n FROM empleado),
walk AS (SELECT first + 10 * i AS id_emp FROM s, range(0, (SELECT n FROM s)) t(i))
SELECT id_emp::BIGINT AS id_emp, 'missing' AS motivo FROM walk
WHERE id_emp NOT IN (SELECT id_emp FROM empleado)
UNION ALL
SELECT DISTINCT e.id_emp::BIGINT, 'off_walk' FROM empleado e, s
WHERE (e.id_emp - s.first) % 10 <> 0 OR e.id_emp >= s.first + 10 * s.n
