-- Each doctor's distinct 2025 visits, zero when none.
WITH counts AS (
    SELECT med_run, count(DISTINCT ate_id) AS n FROM atencion
    WHERE fecha_atencion >= DATE '2025-01-01' AND fecha_atencion < DATE '2026-01-01'
    GROUP BY med_run
),
totals AS (
    SELECT m.*, coalesce(c.n, 0) AS total FROM medico m LEFT JOIN counts c USING (med_run)
)
SELECT med_run::BIGINT AS med_run, uni_id::INTEGER AS uni_id, total::BIGINT AS total_aten_medicas FROM totals
