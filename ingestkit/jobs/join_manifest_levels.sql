-- join_manifest_levels: feed files with their request's type and date.
SELECT f.gstn_l2_seq_id, f.gstn_l1_seq_id, r.return_type, r.req_date, f.file_path, f.process_status,
       f.td_counts, f.updated_date
FROM feed_files f JOIN feed_requests r ON f.gstn_l1_seq_id = r.gstn_l1_seq_id
