-- assign_batches: batch number of every pending file, 100 per batch and kind.
SELECT stmnt_type, meta_info_seq_id,
       CAST(ceil(row_number() OVER (PARTITION BY stmnt_type ORDER BY update_date ASC NULLS LAST, meta_info_seq_id) / 100.0) AS INTEGER) AS batch_no
FROM stmt_files WHERE prcsng_status = 'U' AND prcs_stage = 'FVC' AND sft_code = 'SFT-016' AND stmnt_type IN ('NB', 'CB', 'DB')
