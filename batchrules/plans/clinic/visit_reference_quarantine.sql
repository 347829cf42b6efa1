-- Visits whose patient, doctor or specialty cannot be resolved, one row per problem.
WITH v AS (SELECT DISTINCT * FROM atencion)
SELECT ate_id::BIGINT AS ate_id, motivo, pac_run::BIGINT AS pac_run, med_run::BIGINT AS med_run,
       esp_id::INTEGER AS esp_id
FROM (
    SELECT v.*, 'paciente' AS motivo FROM v WHERE pac_run NOT IN (SELECT pac_run FROM paciente)
    UNION ALL
    SELECT v.*, 'medico' FROM v WHERE med_run NOT IN (SELECT med_run FROM medico)
    UNION ALL
    SELECT v.*, 'especialidad' FROM v
    WHERE esp_id IS NULL OR esp_id NOT IN (SELECT esp_id FROM especialidad)
)
