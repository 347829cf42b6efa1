-- National ids held by more than one customer number.
SELECT numrun::BIGINT AS numrun, count(DISTINCT nro_cliente)::BIGINT AS clientes,
       list_sort(list(DISTINCT nro_cliente::BIGINT)) AS nros_cliente
FROM cliente GROUP BY numrun HAVING count(DISTINCT nro_cliente) > 1
