-- Exact distinct visits and patients per doctor over the whole history.
SELECT med_run::BIGINT AS med_run, count(DISTINCT ate_id)::BIGINT AS visitas,
       count(DISTINCT pac_run)::BIGINT AS pacientes
FROM atencion GROUP BY med_run
