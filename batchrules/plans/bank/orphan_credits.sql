-- Credits whose owner is missing from the customer table.
SELECT DISTINCT nro_solic_credito::BIGINT AS nro_solic_credito, nro_cliente::BIGINT AS nro_cliente,
       cod_credito::INTEGER AS cod_credito, fecha_solic_cred, monto_solicitado
FROM credito_cliente WHERE nro_cliente NOT IN (SELECT nro_cliente FROM cliente)
