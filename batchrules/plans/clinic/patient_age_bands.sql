-- Patients per senior-discount age band at 2026-01-20.
WITH a AS (SELECT date_sub('year', fecha_nacimiento, DATE '2026-01-20') AS edad, fecha_nacimiento FROM paciente)
SELECT CASE WHEN fecha_nacimiento IS NULL THEN 'sin_dato'
            WHEN edad < 65 THEN '<65' WHEN edad BETWEEN 65 AND 70 THEN '65-70'
            WHEN edad BETWEEN 71 AND 75 THEN '71-75' WHEN edad BETWEEN 76 AND 80 THEN '76-80'
            WHEN edad BETWEEN 81 AND 85 THEN '81-85' WHEN edad BETWEEN 86 AND 120 THEN '86-120'
            ELSE '>120' END AS banda,
       count(*)::BIGINT AS pacientes
FROM a GROUP BY 1
