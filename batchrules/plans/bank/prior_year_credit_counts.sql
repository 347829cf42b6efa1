-- Distinct 2025 credits of every customer, zero when none.
SELECT cl.nro_cliente::BIGINT AS nro_cliente, count(DISTINCT c.nro_solic_credito)::BIGINT AS creditos
FROM cliente cl
LEFT JOIN credito_cliente c ON c.nro_cliente = cl.nro_cliente
     AND c.fecha_solic_cred >= DATE '2025-01-01' AND c.fecha_solic_cred < DATE '2026-01-01'
GROUP BY cl.nro_cliente
