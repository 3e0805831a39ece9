-- flag_duplicates: rows repeating another row's key within their file, per uniqueness check.
WITH named AS (
    SELECT r.*,
           CASE WHEN starts_with(source_file, 'file:/data/inbound/sft016/')
                THEN url_decode(substr(source_file, 27)) END AS file_name
    FROM stmt_rows r
), matched AS (
    SELECT f.meta_info_seq_id, f.fin_year_id AS file_year, n.*
    FROM named n JOIN stmt_files f ON n.file_name = f.dcrypt_file_name
), readable AS (
    SELECT * FROM matched
    WHERE meta_info_seq_id NOT IN (SELECT meta_info_seq_id FROM matched WHERE bad_line IS NOT NULL)
), dup AS (
    SELECT *,
        line_no > min(line_no) OVER (PARTITION BY meta_info_seq_id,
            regexp_full_match(trim(rsn), '[0-9]+'),
            CASE WHEN regexp_full_match(trim(rsn), '[0-9]+') THEN ltrim(trim(rsn), '0') ELSE rsn END) AS d25,
        line_no > min(line_no) OVER (PARTITION BY meta_info_seq_id, pan, account_type, account_number) AS d47,
        line_no > min(line_no) OVER (PARTITION BY meta_info_seq_id, fy, name, pan, aadhaar, mobile, email,
            account_number, account_type, interest) AS d48
    FROM readable
)
SELECT meta_info_seq_id, line_no, 25 AS vldtn_id FROM dup WHERE d25
UNION ALL SELECT meta_info_seq_id, line_no, 47 FROM dup WHERE d47
UNION ALL SELECT meta_info_seq_id, line_no, 48 FROM dup WHERE d48
