-- The visit table without exact repeated rows.
SELECT DISTINCT ate_id::BIGINT AS ate_id, pac_run::BIGINT AS pac_run, med_run::BIGINT AS med_run,
       esp_id::INTEGER AS esp_id, fecha_atencion
FROM atencion
