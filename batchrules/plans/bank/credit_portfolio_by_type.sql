-- Credit portfolio per customer type, credit code and request year.
WITH c AS (SELECT DISTINCT * FROM credito_cliente)
SELECT t.nombre_tipo_cliente AS tipo_cliente, c.cod_credito::INTEGER AS cod_credito,
       year(c.fecha_solic_cred)::INTEGER AS anio, count(DISTINCT c.nro_cliente)::BIGINT AS clientes,
       count(DISTINCT c.nro_solic_credito)::BIGINT AS creditos,
       sum(c.monto_solicitado)::DECIMAL(20,0) AS monto_total
FROM c
LEFT JOIN cliente cl ON cl.nro_cliente = c.nro_cliente
LEFT JOIN tipo_cliente t ON t.cod_tipo_cliente = cl.cod_tipo_cliente
GROUP BY 1, 2, 3
