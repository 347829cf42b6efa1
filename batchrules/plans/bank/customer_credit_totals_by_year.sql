-- Credit requests per borrower and calendar year.
WITH c AS (SELECT DISTINCT * FROM credito_cliente)
SELECT nro_cliente::BIGINT AS nro_cliente, year(fecha_solic_cred)::INTEGER AS anio,
       count(*)::BIGINT AS creditos, sum(monto_solicitado)::DECIMAL(20,0) AS monto_total,
       count(*) FILTER (WHERE monto_solicitado IS NULL)::BIGINT AS montos_nulos
FROM c GROUP BY 1, 2
