-- Largest 2025 visit count of any doctor and how many doctors reach it.
WITH counts AS (
    SELECT med_run, count(DISTINCT ate_id) AS n FROM atencion
    WHERE fecha_atencion >= DATE '2025-01-01' AND fecha_atencion < DATE '2026-01-01'
    GROUP BY med_run
),
totals AS (
    SELECT m.*, coalesce(c.n, 0) AS total FROM medico m LEFT JOIN counts c USING (med_run)
)
SELECT coalesce(max(total), 0)::BIGINT AS peak,
       count(*) FILTER (WHERE total = (SELECT coalesce(max(total), 0) FROM totals))::BIGINT AS en_peak
FROM totals
