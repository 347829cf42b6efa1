-- Base salaries per marital status.
SELECT e.id_estado_civil::INTEGER AS id_estado_civil, any_value(ec.nombre_estado_civil) AS nombre_estado_civil,
       count(*)::BIGINT AS empleados, sum(e.sueldo_base)::BIGINT AS sueldo_total,
       min(e.sueldo_base)::BIGINT AS sueldo_min, max(e.sueldo_base)::BIGINT AS sueldo_max,
       sum(e.sueldo_base)::DOUBLE / count(*) AS sueldo_promedio
FROM empleado e LEFT JOIN estado_civil ec ON ec.id_estado_civil = e.id_estado_civil
GROUP BY e.id_estado_civil
