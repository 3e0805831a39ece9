-- worst_status: highest status and count per file of the latest feed run.
WITH j AS (SELECT arg_max(spark_job_id, TRY_CAST(spark_job_id AS DECIMAL(38,0))) AS job FROM feed_events)
SELECT gstn_l2_seq_id, max(process_status) AS process_status, coalesce(max(td_counts), 0) AS td_counts
FROM feed_events WHERE spark_job_id = (SELECT job FROM j) GROUP BY gstn_l2_seq_id
