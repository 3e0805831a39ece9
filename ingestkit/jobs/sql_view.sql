-- sql_view: manifest counts per code, kind and status.
SELECT sft_code, stmnt_type, prcsng_status, count(*) AS files FROM stmt_files GROUP BY ALL
