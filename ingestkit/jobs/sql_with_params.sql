-- sql_with_params: the next 50 pending corrections.
SELECT meta_info_seq_id, update_date,
    CAST(row_number() OVER (ORDER BY update_date ASC NULLS LAST, meta_info_seq_id) AS INTEGER) AS rank_pos
FROM stmt_files WHERE prcsng_status = 'U' AND prcs_stage = 'FVC' AND stmnt_type = 'CB' AND sft_code = 'SFT-016'
ORDER BY update_date ASC NULLS LAST, meta_info_seq_id LIMIT 50
