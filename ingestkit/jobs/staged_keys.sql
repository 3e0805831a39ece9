-- staged_keys: ledger keys the latest retiring run staged.
WITH j AS (SELECT arg_max(job_id, TRY_CAST(job_id AS DECIMAL(38,0))) AS job FROM stmt_events WHERE prcs_stage = 'DMI')
SELECT DISTINCT target_table_meta_id, target_table_rsn FROM stmt_events
WHERE prcs_stage = 'DMI' AND job_id = (SELECT job FROM j)
