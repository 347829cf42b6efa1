-- Community-service roster for 2025 (processing date 2026-01-20).
WITH counts AS (
    SELECT med_run, count(DISTINCT ate_id) AS n FROM atencion
    WHERE fecha_atencion >= DATE '2025-01-01' AND fecha_atencion < DATE '2026-01-01'
    GROUP BY med_run
),
totals AS (
    SELECT m.*, coalesce(c.n, 0) AS total FROM medico m LEFT JOIN counts c USING (med_run)
)
, peak AS (SELECT coalesce(max(total), 0) AS peak FROM totals),
roster AS (
    SELECT row_number() OVER (ORDER BY u.nombre, t.apaterno, t.med_run)::BIGINT AS id_med_scomun,
        u.nombre AS unidad,
        ' ' || substr(lpad(t.med_run::VARCHAR, 8, '0'), 1, 2) || '.'
            || substr(lpad(t.med_run::VARCHAR, 8, '0'), 3, 3) || '.'
            || substr(lpad(t.med_run::VARCHAR, 8, '0'), 6, 3) || '-' || t.dv_run AS run_medico,
        concat(t.pnombre, ' ', t.snombre, ' ', t.apaterno, ' ', t.amaterno) AS nombre_medico,
        substr(u.nombre, 1, 2)
            || CASE WHEN length(t.apaterno) >= 3 THEN substr(t.apaterno, length(t.apaterno) - 2, 1) ELSE '' END
            || CASE WHEN length(t.apaterno) >= 2 THEN substr(t.apaterno, length(t.apaterno) - 1, 1) ELSE '' END
            || right(t.med_run::VARCHAR, 3) || '@medicocktk.cl' AS correo_institucional,
        t.total::BIGINT AS total_aten_medicas,
        CASE WHEN t.uni_id IN (100, 400) THEN 'Servicio de Atención Primaria de Urgencia (SAPU)'
             WHEN t.uni_id IN (300, 500, 900) THEN 'Hospitales del área de la Salud Pública'
             WHEN t.uni_id = 600 THEN 'Centros de Salud Familiar (CESFAM)'
             WHEN t.uni_id IN (200, 700, 800, 1000) THEN
                CASE WHEN t.total <= 3 THEN 'Servicio de Atención Primaria de Urgencia (SAPU)'
                     ELSE 'Hospitales del área de la Salud Pública' END
        END AS destinacion
    FROM totals t JOIN unidad u ON u.uni_id = t.uni_id
    WHERE t.total < (SELECT peak FROM peak)
)
SELECT * FROM roster
