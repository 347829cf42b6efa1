-- Visits and distinct patients per doctor unit and month.
WITH v AS (SELECT DISTINCT * FROM atencion)
SELECT m.uni_id::INTEGER AS uni_id, date_trunc('month', v.fecha_atencion)::DATE AS mes,
       count(DISTINCT v.ate_id)::BIGINT AS visitas, count(DISTINCT v.pac_run)::BIGINT AS pacientes
FROM v LEFT JOIN medico m ON m.med_run = v.med_run
GROUP BY 1, 2
