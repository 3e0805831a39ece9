-- delete_rows: ledger without rows of still-pending files.
SELECT l.meta_info_seq_id, l.rsn, l.status_flag FROM stmt_ledger l
LEFT JOIN stmt_files f ON l.meta_info_seq_id = f.meta_info_seq_id
WHERE NOT coalesce(f.prcsng_status = 'U' AND f.prcs_stage = 'FVC', false)
