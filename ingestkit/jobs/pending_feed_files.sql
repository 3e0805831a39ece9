-- pending_feed_files: pending feed files of every type.
SELECT f.gstn_l2_seq_id, f.gstn_l1_seq_id, r.return_type, f.file_path, f.updated_date
FROM feed_files f JOIN feed_requests r ON f.gstn_l1_seq_id = r.gstn_l1_seq_id
WHERE f.process_status = 2 AND r.return_type IN ('GSTNDT', 'GSTNMBR', 'FILDTLR3B', 'FILDTLR1', 'FILDTLR1CP', 'FILDTLR1SP')
