-- statement_family: every file of each pending statement family.
WITH roots AS (
    SELECT DISTINCT stmnt_type AS for_kind, coalesce(orgnl_stmnt_id, stmnt_id) AS r FROM stmt_files WHERE prcsng_status = 'U' AND prcs_stage = 'FVC' AND sft_code = 'SFT-016' AND stmnt_type IN ('NB', 'CB', 'DB')
)
SELECT DISTINCT roots.for_kind, f.meta_info_seq_id, roots.r AS root_stmnt_id, f.stmnt_type
FROM stmt_files f JOIN roots ON f.orgnl_stmnt_id = roots.r OR f.stmnt_id = roots.r
WHERE f.sft_code = 'SFT-016'
