-- explode_violations: one row per invalid statement row and code.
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
), coded AS (
    SELECT meta_info_seq_id, line_no, list_filter([
        CASE WHEN regexp_matches(trim(rsn), '[^0-9]') THEN 23 END,
        CASE WHEN length(rsn) > 10 THEN 22 END,
        CASE WHEN rsn IS NULL THEN 21 END,
        CASE WHEN regexp_full_match(rsn, '[+-]?[0-9]+(\.[0-9]+)?[eE][+-]?[0-9]+') THEN 24 END,
        CASE WHEN regexp_matches(trim(fy), '[^0-9]') THEN 27 END,
        CASE WHEN length(fy) IS DISTINCT FROM 4 THEN 26 END,
        CASE WHEN fy IS NULL THEN 102 END,
        CASE WHEN fy IS NOT NULL AND NOT coalesce(
             CASE WHEN regexp_full_match(trim(fy), '[+-]?[0-9]+') THEN TRY_CAST(trim(fy) AS BIGINT) END
             = file_year, false) THEN 28 END,
        CASE WHEN length(name) > 150 THEN 30 END,
        CASE WHEN name IS NULL THEN 29 END,
        CASE WHEN length(pan) IS DISTINCT FROM 10 THEN 31 END,
        CASE WHEN pan IS NULL THEN 103 END,
        CASE WHEN length(aadhaar) > 15 THEN 38 END,
        CASE WHEN regexp_full_match(aadhaar, '[+-]?[0-9]+(\.[0-9]+)?[eE][+-]?[0-9]+') THEN 39 END,
        CASE WHEN length(mobile) > 20 THEN 41 END,
        CASE WHEN regexp_full_match(mobile, '[+-]?[0-9]+(\.[0-9]+)?[eE][+-]?[0-9]+') THEN 42 END,
        CASE WHEN length(email) > 100 THEN 40 END,
        CASE WHEN length(account_number) > 20 THEN 33 END,
        CASE WHEN account_number IS NULL THEN 32 END,
        CASE WHEN regexp_full_match(account_number, '[+-]?[0-9]+(\.[0-9]+)?[eE][+-]?[0-9]+') THEN 34 END,
        CASE WHEN length(account_type) > 1 THEN 36 END,
        CASE WHEN account_type IS NULL THEN 35 END,
        CASE WHEN NOT coalesce(trim(account_type) IN ('S', 'T', 'R', 'O', 's', 't', 'r', 'o'), false) THEN 37 END,
        CASE WHEN regexp_matches(trim(interest), '[^0-9]') THEN 44 END,
        CASE WHEN length(interest) > 15 THEN 45 END,
        CASE WHEN interest IS NULL THEN 43 END,
        CASE WHEN regexp_full_match(interest, '[+-]?[0-9]+(\.[0-9]+)?[eE][+-]?[0-9]+') THEN 46 END,
        CASE WHEN d25 THEN 25 END, CASE WHEN d47 THEN 47 END, CASE WHEN d48 THEN 48 END],
        lambda x: x IS NOT NULL) AS codes
    FROM dup
)
SELECT meta_info_seq_id, line_no, CAST(code AS INTEGER) AS vldtn_id FROM (SELECT meta_info_seq_id, line_no, unnest(codes) AS code FROM coded)
