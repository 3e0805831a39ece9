-- find_double_loads: records loaded more than once.
SELECT meta_info_seq_id, rsn, count(*) AS copies, min(create_date) AS first_create_date,
    max(create_date) AS last_create_date,
    count(DISTINCT (fin_year_id, name, pan, adhar_num, mobile_no, email_id, acnt_num, acnt_type, intrst_amount,
                    valid_pan_flag, status_flag, create_by, update_by)) = 1 AS same_values
FROM stmt_ledger GROUP BY meta_info_seq_id, rsn HAVING count(*) > 1
