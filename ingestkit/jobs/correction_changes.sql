-- correction_changes: old and new value of each field that a loaded correction changed.
WITH v AS (
    SELECT coalesce(orgnl_stmnt_id, stmnt_id) AS root_stmnt_id, rsn, l.meta_info_seq_id, stmnt_type,
        min(create_date) AS loaded,
        list(DISTINCT {'fin_year_id': CAST(l.fin_year_id AS VARCHAR), 'name': name, 'pan': pan, 'adhar_num': adhar_num,
            'mobile_no': mobile_no, 'email_id': email_id, 'acnt_num': acnt_num, 'acnt_type': acnt_type,
            'intrst_amount': CAST(intrst_amount AS VARCHAR)}) AS vals
    FROM stmt_ledger l JOIN stmt_files f USING (meta_info_seq_id)
    WHERE prcsng_status = 'A' AND stmnt_type IN ('NB', 'CB') GROUP BY ALL
), o AS (
    SELECT *, vals[1] AS n, lag(vals[1]) OVER w AS o, lag(meta_info_seq_id) OVER w AS before,
        max(len(vals)) OVER (PARTITION BY root_stmnt_id, rsn) AS most
    FROM v WINDOW w AS (PARTITION BY root_stmnt_id, rsn ORDER BY loaded, meta_info_seq_id)
), p AS (
    SELECT root_stmnt_id, rsn, meta_info_seq_id, before, o, n, unnest(['fin_year_id', 'name', 'pan', 'adhar_num',
        'mobile_no', 'email_id', 'acnt_num', 'acnt_type', 'intrst_amount']) AS field
    FROM o WHERE most = 1 AND stmnt_type = 'CB' AND before IS NOT NULL
), q AS (
    SELECT *, json_extract_string(to_json(o), '$.' || field) AS old_value,
        json_extract_string(to_json(n), '$.' || field) AS new_value FROM p
)
SELECT root_stmnt_id, rsn, meta_info_seq_id, field, before AS replaced_meta_info_seq_id, old_value, new_value
FROM q WHERE old_value IS DISTINCT FROM new_value
