-- Labelled audit lines of the credentials run, without passwords.
WITH e AS (
    SELECT e.*, ec.nombre_estado_civil, lower(e.appaterno_emp) AS s,
           date_sub('year', e.fecha_contrato, DATE '2026-01-20') AS anios
    FROM empleado e JOIN estado_civil ec ON ec.id_estado_civil = e.id_estado_civil
),
creds AS (
    SELECT id_emp::BIGINT AS id_emp, numrun_emp::BIGINT AS numrun_emp, dvrun_emp,
        concat(pnombre_emp, ' ', snombre_emp, ' ', appaterno_emp, ' ', apmaterno_emp) AS nombre_empleado,
        lower(substr(nombre_estado_civil, 1, 1)) || substr(pnombre_emp, 1, 3)
            || length(pnombre_emp)::VARCHAR || '*' || (sueldo_base % 10)::VARCHAR || dvrun_emp
            || CASE WHEN fecha_contrato IS NULL THEN ''
                    ELSE anios::VARCHAR || CASE WHEN anios < 10 THEN 'X' ELSE '' END END
            AS nombre_usuario,
        substr(numrun_emp::VARCHAR, 3, 1) || (year(fecha_nac) + 2)::VARCHAR
            || lpad(((sueldo_base - 1) % 1000)::VARCHAR, 3, '0')
            || CASE WHEN id_estado_civil IN (10, 60) THEN substr(s, 1, 2)
                    WHEN id_estado_civil IN (20, 30) THEN substr(s, 1, 1) || substr(s, length(s), 1)
                    WHEN id_estado_civil = 40 THEN
                        CASE WHEN length(s) >= 3 THEN substr(s, length(s) - 2, 1) ELSE '' END
                        || CASE WHEN length(s) >= 2 THEN substr(s, length(s) - 1, 1) ELSE '' END
                    WHEN id_estado_civil = 50 THEN substr(s, length(s), 1)
                    ELSE '' END
            || id_emp::VARCHAR || '1' || '2026' AS clave_usuario
    FROM e
)
SELECT id_emp, 'NOMBRE EMPLEADO' AS etiqueta, nombre_empleado AS valor FROM creds
UNION ALL SELECT id_emp, 'ID EMPLEADO', id_emp::VARCHAR FROM creds
UNION ALL SELECT id_emp, 'NOMBRE USUARIO', nombre_usuario FROM creds
UNION ALL SELECT id_emp, 'FECHA ACTUAL', '2026-01-20' FROM creds
