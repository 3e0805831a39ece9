-- pending_roots: distinct (kind, root) pairs with pending work.
SELECT DISTINCT stmnt_type, coalesce(orgnl_stmnt_id, stmnt_id) AS root_stmnt_id
FROM stmt_files WHERE prcsng_status = 'U' AND prcs_stage = 'FVC' AND sft_code = 'SFT-016' AND stmnt_type IN ('NB', 'CB', 'DB')
