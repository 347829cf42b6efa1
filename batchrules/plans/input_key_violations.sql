-- Declared keys of every input table that are NULL or held by several rows.
SELECT 'tipo_cliente' AS tabla, coalesce(cod_tipo_cliente::VARCHAR, '') AS clave, filas::BIGINT AS filas, distintas::BIGINT AS distintas
FROM (
    SELECT cod_tipo_cliente, count(*) AS filas, (cod_tipo_cliente IS NULL) AS has_null FROM tipo_cliente GROUP BY cod_tipo_cliente
) a
JOIN (
    SELECT cod_tipo_cliente, count(*) AS distintas FROM (SELECT DISTINCT * FROM tipo_cliente) GROUP BY cod_tipo_cliente
) b USING (cod_tipo_cliente)
WHERE a.has_null OR a.filas > 1
UNION ALL
SELECT 'estado_civil' AS tabla, coalesce(id_estado_civil::VARCHAR, '') AS clave, filas::BIGINT AS filas, distintas::BIGINT AS distintas
FROM (
    SELECT id_estado_civil, count(*) AS filas, (id_estado_civil IS NULL) AS has_null FROM estado_civil GROUP BY id_estado_civil
) a
JOIN (
    SELECT id_estado_civil, count(*) AS distintas FROM (SELECT DISTINCT * FROM estado_civil) GROUP BY id_estado_civil
) b USING (id_estado_civil)
WHERE a.has_null OR a.filas > 1
UNION ALL
SELECT 'especialidad' AS tabla, coalesce(esp_id::VARCHAR, '') AS clave, filas::BIGINT AS filas, distintas::BIGINT AS distintas
FROM (
    SELECT esp_id, count(*) AS filas, (esp_id IS NULL) AS has_null FROM especialidad GROUP BY esp_id
) a
JOIN (
    SELECT esp_id, count(*) AS distintas FROM (SELECT DISTINCT * FROM especialidad) GROUP BY esp_id
) b USING (esp_id)
WHERE a.has_null OR a.filas > 1
UNION ALL
SELECT 'unidad' AS tabla, coalesce(uni_id::VARCHAR, '') AS clave, filas::BIGINT AS filas, distintas::BIGINT AS distintas
FROM (
    SELECT uni_id, count(*) AS filas, (uni_id IS NULL) AS has_null FROM unidad GROUP BY uni_id
) a
JOIN (
    SELECT uni_id, count(*) AS distintas FROM (SELECT DISTINCT * FROM unidad) GROUP BY uni_id
) b USING (uni_id)
WHERE a.has_null OR a.filas > 1
UNION ALL
SELECT 'cliente' AS tabla, coalesce(nro_cliente::VARCHAR, '') AS clave, filas::BIGINT AS filas, distintas::BIGINT AS distintas
FROM (
    SELECT nro_cliente, count(*) AS filas, (nro_cliente IS NULL) AS has_null FROM cliente GROUP BY nro_cliente
) a
JOIN (
    SELECT nro_cliente, count(*) AS distintas FROM (SELECT DISTINCT * FROM cliente) GROUP BY nro_cliente
) b USING (nro_cliente)
WHERE a.has_null OR a.filas > 1
UNION ALL
SELECT 'credito_cliente' AS tabla, coalesce(nro_solic_credito::VARCHAR, '') AS clave, filas::BIGINT AS filas, distintas::BIGINT AS distintas
FROM (
    SELECT nro_solic_credito, count(*) AS filas, (nro_solic_credito IS NULL) AS has_null FROM credito_cliente GROUP BY nro_solic_credito
) a
JOIN (
    SELECT nro_solic_credito, count(*) AS distintas FROM (SELECT DISTINCT * FROM credito_cliente) GROUP BY nro_solic_credito
) b USING (nro_solic_credito)
WHERE a.has_null OR a.filas > 1
UNION ALL
SELECT 'cuota_credito_cliente' AS tabla, coalesce(nro_solic_credito::VARCHAR, '') || '|' || coalesce(nro_cuota::VARCHAR, '') AS clave, filas::BIGINT AS filas, distintas::BIGINT AS distintas
FROM (
    SELECT nro_solic_credito, nro_cuota, count(*) AS filas, (nro_solic_credito IS NULL OR nro_cuota IS NULL) AS has_null FROM cuota_credito_cliente GROUP BY nro_solic_credito, nro_cuota
) a
JOIN (
    SELECT nro_solic_credito, nro_cuota, count(*) AS distintas FROM (SELECT DISTINCT * FROM cuota_credito_cliente) GROUP BY nro_solic_credito, nro_cuota
) b USING (nro_solic_credito, nro_cuota)
WHERE a.has_null OR a.filas > 1
UNION ALL
SELECT 'empleado' AS tabla, coalesce(id_emp::VARCHAR, '') AS clave, filas::BIGINT AS filas, distintas::BIGINT AS distintas
FROM (
    SELECT id_emp, count(*) AS filas, (id_emp IS NULL) AS has_null FROM empleado GROUP BY id_emp
) a
JOIN (
    SELECT id_emp, count(*) AS distintas FROM (SELECT DISTINCT * FROM empleado) GROUP BY id_emp
) b USING (id_emp)
WHERE a.has_null OR a.filas > 1
UNION ALL
SELECT 'paciente' AS tabla, coalesce(pac_run::VARCHAR, '') AS clave, filas::BIGINT AS filas, distintas::BIGINT AS distintas
FROM (
    SELECT pac_run, count(*) AS filas, (pac_run IS NULL) AS has_null FROM paciente GROUP BY pac_run
) a
JOIN (
    SELECT pac_run, count(*) AS distintas FROM (SELECT DISTINCT * FROM paciente) GROUP BY pac_run
) b USING (pac_run)
WHERE a.has_null OR a.filas > 1
UNION ALL
SELECT 'medico' AS tabla, coalesce(med_run::VARCHAR, '') AS clave, filas::BIGINT AS filas, distintas::BIGINT AS distintas
FROM (
    SELECT med_run, count(*) AS filas, (med_run IS NULL) AS has_null FROM medico GROUP BY med_run
) a
JOIN (
    SELECT med_run, count(*) AS distintas FROM (SELECT DISTINCT * FROM medico) GROUP BY med_run
) b USING (med_run)
WHERE a.has_null OR a.filas > 1
UNION ALL
SELECT 'atencion' AS tabla, coalesce(ate_id::VARCHAR, '') AS clave, filas::BIGINT AS filas, distintas::BIGINT AS distintas
FROM (
    SELECT ate_id, count(*) AS filas, (ate_id IS NULL) AS has_null FROM atencion GROUP BY ate_id
) a
JOIN (
    SELECT ate_id, count(*) AS distintas FROM (SELECT DISTINCT * FROM atencion) GROUP BY ate_id
) b USING (ate_id)
WHERE a.has_null OR a.filas > 1
UNION ALL
SELECT 'pago_atencion' AS tabla, coalesce(ate_id::VARCHAR, '') AS clave, filas::BIGINT AS filas, distintas::BIGINT AS distintas
FROM (
    SELECT ate_id, count(*) AS filas, (ate_id IS NULL) AS has_null FROM pago_atencion GROUP BY ate_id
) a
JOIN (
    SELECT ate_id, count(*) AS distintas FROM (SELECT DISTINCT * FROM pago_atencion) GROUP BY ate_id
) b USING (ate_id)
WHERE a.has_null OR a.filas > 1
