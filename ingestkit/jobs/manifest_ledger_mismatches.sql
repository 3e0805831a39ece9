-- manifest_ledger_mismatches: files whose manifest state disagrees with the ledger.
WITH n AS (SELECT meta_info_seq_id, count(*) AS ledger_rows FROM stmt_ledger GROUP BY 1)
SELECT f.meta_info_seq_id, f.prcsng_status, f.prcs_stage, coalesce(n.ledger_rows, 0) AS ledger_rows,
       CASE WHEN f.prcsng_status = 'A' THEN 'accepted_without_rows' ELSE 'rows_without_acceptance' END AS problem
FROM stmt_files f LEFT JOIN n USING (meta_info_seq_id)
WHERE (f.prcsng_status = 'A' AND coalesce(n.ledger_rows, 0) = 0)
   OR ((f.prcsng_status IS DISTINCT FROM 'A') AND coalesce(n.ledger_rows, 0) > 0)
UNION ALL
SELECT n.meta_info_seq_id, NULL, NULL, n.ledger_rows, 'unknown_file' FROM n
WHERE n.meta_info_seq_id NOT IN (SELECT meta_info_seq_id FROM stmt_files)
