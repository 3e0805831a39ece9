-- repair_ledger: the ledger without rows of unaccepted files, with current master flags and one copy per version.
WITH renewed AS (
    SELECT l.* REPLACE (CASE WHEN m.pan IS NULL THEN 'N' ELSE 'Y' END AS valid_pan_flag)
    FROM stmt_ledger l
    LEFT JOIN (SELECT DISTINCT pan FROM pan_master) m ON l.pan = m.pan
    WHERE l.meta_info_seq_id NOT IN (SELECT meta_info_seq_id FROM stmt_files WHERE prcsng_status <> 'A')
)
SELECT meta_info_seq_id, rsn, pan, intrst_amount, valid_pan_flag, status_flag, min(create_date) AS create_date
FROM renewed
GROUP BY meta_info_seq_id, rsn, fin_year_id, name, pan, adhar_num, mobile_no, email_id, acnt_num, acnt_type, intrst_amount,
         valid_pan_flag, status_flag, create_by, update_by
