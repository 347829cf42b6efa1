-- Instalments due per calendar month: value, payments and late payments.
WITH q AS (SELECT DISTINCT * FROM cuota_credito_cliente)
SELECT date_trunc('month', fecha_venc_cuota)::DATE AS mes, count(*)::BIGINT AS cuotas,
       sum(valor_cuota)::DECIMAL(20,0) AS valor_total,
       count(*) FILTER (WHERE fecha_pago_cuota IS NOT NULL)::BIGINT AS pagadas,
       sum(monto_pagado)::DECIMAL(20,0) AS monto_pagado_total,
       count(*) FILTER (WHERE fecha_pago_cuota > fecha_venc_cuota)::BIGINT AS pagadas_tarde
FROM q GROUP BY 1
