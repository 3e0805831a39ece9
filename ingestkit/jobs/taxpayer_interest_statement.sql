-- taxpayer_interest_statement: interest per known taxpayer and year over accepted statements.
WITH r AS (
    SELECT DISTINCT l.meta_info_seq_id, rsn, pan, l.fin_year_id, acnt_type, acnt_num, intrst_amount,
        coalesce(orgnl_stmnt_id, stmnt_id) AS root
    FROM stmt_ledger l JOIN stmt_files f USING (meta_info_seq_id)
    WHERE status_flag = 'A' AND prcsng_status = 'A' AND pan IN (SELECT pan FROM pan_master)
)
SELECT pan, fin_year_id, count(*) AS records, count(DISTINCT root) AS statements, count(DISTINCT acnt_num) AS accounts,
    CAST(coalesce(sum(intrst_amount), 0) AS BIGINT) AS interest_total
FROM r GROUP BY pan, fin_year_id
