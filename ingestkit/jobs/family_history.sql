-- family_history: ledger versions of families pending amendments touch.
WITH roots AS (
    SELECT DISTINCT stmnt_type AS for_kind, coalesce(orgnl_stmnt_id, stmnt_id) AS r FROM stmt_files
    WHERE prcsng_status = 'U' AND prcs_stage = 'FVC' AND sft_code = 'SFT-016' AND stmnt_type IN ('NB', 'CB', 'DB') AND stmnt_type IN ('CB', 'DB')
), fam AS (
    SELECT DISTINCT roots.for_kind, f.meta_info_seq_id, roots.r AS root_stmnt_id, f.stmnt_type
    FROM stmt_files f JOIN roots ON f.orgnl_stmnt_id = roots.r OR f.stmnt_id = roots.r WHERE f.sft_code = 'SFT-016'
)
SELECT fam.for_kind, l.meta_info_seq_id, l.rsn, fam.root_stmnt_id, fam.stmnt_type, l.status_flag, l.intrst_amount
FROM stmt_ledger l JOIN fam ON l.meta_info_seq_id = fam.meta_info_seq_id
