-- 2025 doctor workload per clinic unit.
WITH counts AS (
    SELECT med_run, count(DISTINCT ate_id) AS n FROM atencion
    WHERE fecha_atencion >= DATE '2025-01-01' AND fecha_atencion < DATE '2026-01-01'
    GROUP BY med_run
),
totals AS (
    SELECT m.*, coalesce(c.n, 0) AS total FROM medico m LEFT JOIN counts c USING (med_run)
)
SELECT t.uni_id::INTEGER AS uni_id, any_value(u.nombre) AS nombre, count(*)::BIGINT AS medicos,
       sum(t.total)::BIGINT AS visitas, max(t.total)::BIGINT AS max_visitas,
       count(*) FILTER (WHERE t.total = 0)::BIGINT AS sin_visitas
FROM totals t LEFT JOIN unidad u ON u.uni_id = t.uni_id
GROUP BY t.uni_id
