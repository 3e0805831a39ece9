-- attach_manifest: rows of pending new-statement files, one empty row per file without rows.
WITH named AS (
    SELECT r.*,
           CASE WHEN starts_with(source_file, 'file:/data/inbound/sft016/')
                THEN url_decode(substr(source_file, 27)) END AS file_name
    FROM stmt_rows r
), pending AS (
    SELECT meta_info_seq_id, dcrypt_file_name FROM stmt_files
    WHERE prcsng_status = 'U' AND prcs_stage = 'FVC' AND sft_code = 'SFT-016' AND stmnt_type = 'NB'
)
SELECT p.meta_info_seq_id, p.dcrypt_file_name, n.line_no, n.rsn, n.bad_line
FROM pending p LEFT JOIN named n ON n.file_name = p.dcrypt_file_name
