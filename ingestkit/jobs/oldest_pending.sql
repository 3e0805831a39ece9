-- oldest_pending: the 100 least recently updated pending files per kind.
SELECT stmnt_type, meta_info_seq_id, update_date, CAST(rank_pos AS INTEGER) AS rank_pos FROM (
    SELECT *, row_number() OVER (PARTITION BY stmnt_type ORDER BY update_date ASC NULLS LAST, meta_info_seq_id) AS rank_pos
    FROM stmt_files WHERE prcsng_status = 'U' AND prcs_stage = 'FVC' AND sft_code = 'SFT-016' AND stmnt_type IN ('NB', 'CB', 'DB')) WHERE rank_pos <= 100
