-- Employees per completed years of service at 2026-01-20.
WITH a AS (SELECT date_sub('year', fecha_contrato, DATE '2026-01-20') AS anios FROM empleado)
SELECT anios::INTEGER AS anios, count(*)::BIGINT AS empleados, (anios < 10) AS menor_10
FROM a GROUP BY anios
