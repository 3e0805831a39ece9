-- apply_feed_status: feed manifest after the latest run's outcomes.
WITH j AS (SELECT arg_max(spark_job_id, TRY_CAST(spark_job_id AS DECIMAL(38,0))) AS job FROM feed_events),
w AS (SELECT gstn_l2_seq_id, max(process_status) AS st, coalesce(max(td_counts), 0) AS td
      FROM feed_events WHERE spark_job_id = (SELECT job FROM j) GROUP BY gstn_l2_seq_id)
SELECT f.gstn_l2_seq_id, f.gstn_l1_seq_id, f.file_path,
    CASE WHEN w.gstn_l2_seq_id IS NULL THEN f.process_status ELSE w.st END AS process_status,
    CASE WHEN w.gstn_l2_seq_id IS NULL THEN f.td_counts ELSE w.td END AS td_counts,
    CASE WHEN w.gstn_l2_seq_id IS NULL THEN f.updated_date ELSE TIMESTAMP '2025-04-01 00:00:00' END AS updated_date
FROM feed_files f LEFT JOIN w USING (gstn_l2_seq_id)
