-- key_set_filter: ledger rows of the families of pending corrections.
WITH roots AS (
    SELECT DISTINCT coalesce(orgnl_stmnt_id, stmnt_id) AS r FROM stmt_files WHERE prcsng_status = 'U' AND prcs_stage = 'FVC' AND sft_code = 'SFT-016' AND stmnt_type IN ('NB', 'CB', 'DB') AND stmnt_type = 'CB'
), keys AS (
    SELECT f.meta_info_seq_id FROM stmt_files f JOIN roots ON f.orgnl_stmnt_id = roots.r OR f.stmnt_id = roots.r
    WHERE f.sft_code = 'SFT-016'
)
SELECT meta_info_seq_id, rsn, status_flag, intrst_amount FROM stmt_ledger
WHERE meta_info_seq_id IN (SELECT meta_info_seq_id FROM keys)
