-- ledger_validity_periods: when each record version of the accepted files was in force.
WITH v AS (
    SELECT coalesce(orgnl_stmnt_id, stmnt_id) AS root_stmnt_id, rsn, l.meta_info_seq_id, stmnt_type, min(create_date) AS valid_from
    FROM stmt_ledger l JOIN stmt_files f USING (meta_info_seq_id)
    WHERE prcsng_status = 'A' AND stmnt_type IN ('NB', 'CB', 'DB')
    GROUP BY ALL
), o AS (
    SELECT *, row_number() OVER (PARTITION BY root_stmnt_id, rsn ORDER BY valid_from,
        CASE stmnt_type WHEN 'NB' THEN 1 WHEN 'CB' THEN 2 ELSE 3 END, meta_info_seq_id) AS n
    FROM v
)
SELECT a.root_stmnt_id, a.rsn, a.meta_info_seq_id, a.valid_from, b.valid_from AS valid_to, b.meta_info_seq_id AS replaced_by
FROM o a LEFT JOIN o b ON a.root_stmnt_id IS NOT DISTINCT FROM b.root_stmnt_id AND a.rsn IS NOT DISTINCT FROM b.rsn AND b.n = a.n + 1
WHERE NOT EXISTS (SELECT 1 FROM o d WHERE d.root_stmnt_id IS NOT DISTINCT FROM a.root_stmnt_id AND d.rsn IS NOT DISTINCT FROM a.rsn
    AND d.stmnt_type = 'DB' AND d.n <= a.n)
