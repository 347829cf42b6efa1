-- Final result of the doctor visit count stream: distinct 2025 visits per doctor.
SELECT med_run::BIGINT AS med_run, count(DISTINCT ate_id)::BIGINT AS total_aten_medicas
FROM atencion
WHERE fecha_atencion >= DATE '2025-01-01' AND fecha_atencion < DATE '2026-01-01'
GROUP BY med_run
