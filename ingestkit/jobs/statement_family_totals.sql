-- statement_family_totals: totals per original statement and its amendments.
WITH f AS (
    SELECT meta_info_seq_id, coalesce(orgnl_stmnt_id, stmnt_id) AS root_stmnt_id FROM stmt_files WHERE sft_code = 'SFT-016'
), l AS (SELECT l.*, f.root_stmnt_id FROM stmt_ledger l JOIN f USING (meta_info_seq_id))
SELECT f.root_stmnt_id, count(*) AS files,
    count(*) FILTER (WHERE f.meta_info_seq_id IN (SELECT meta_info_seq_id FROM stmt_ledger)) AS loaded_files,
    coalesce((SELECT count(DISTINCT rsn) FROM l WHERE l.root_stmnt_id = f.root_stmnt_id), 0) AS records,
    coalesce((SELECT count(*) FROM l WHERE l.root_stmnt_id = f.root_stmnt_id AND status_flag = 'A'), 0) AS active_records,
    CAST(coalesce((SELECT sum(intrst_amount) FROM l WHERE l.root_stmnt_id = f.root_stmnt_id AND status_flag = 'A'), 0) AS BIGINT) AS active_amount
FROM f GROUP BY f.root_stmnt_id
