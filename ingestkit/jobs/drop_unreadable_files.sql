-- drop_unreadable_files: rows of pending new-statement files without malformed lines.
WITH named AS (
    SELECT r.*,
           CASE WHEN starts_with(source_file, 'file:/data/inbound/sft016/')
                THEN url_decode(substr(source_file, 27)) END AS file_name
    FROM stmt_rows r
), m AS (
    SELECT p.meta_info_seq_id, n.line_no, n.bad_line
    FROM stmt_files p JOIN named n ON n.file_name = p.dcrypt_file_name
    WHERE p.prcsng_status = 'U' AND p.prcs_stage = 'FVC' AND p.sft_code = 'SFT-016' AND p.stmnt_type = 'NB'
)
SELECT meta_info_seq_id, line_no FROM m
WHERE meta_info_seq_id NOT IN (SELECT meta_info_seq_id FROM m WHERE bad_line IS NOT NULL)
