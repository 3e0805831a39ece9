-- record_version_history: version summary per record.
SELECT coalesce(f.orgnl_stmnt_id, f.stmnt_id) AS root_stmnt_id, l.rsn, count(*) AS versions,
    count(*) FILTER (WHERE l.status_flag = 'A') AS active_versions, count(DISTINCT l.meta_info_seq_id) AS files,
    max(l.meta_info_seq_id) AS latest_meta_info_seq_id, coalesce(bool_or(f.stmnt_type = 'DB'), false) AS deleted
FROM stmt_ledger l JOIN stmt_files f ON l.meta_info_seq_id = f.meta_info_seq_id
GROUP BY ALL
