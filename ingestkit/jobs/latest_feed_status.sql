-- latest_feed_status: latest event per feed file.
SELECT gstn_l2_seq_id,
    arg_max(process_status, (updated_date, process_status, TRY_CAST(spark_job_id AS DECIMAL(38,0)))) AS process_status,
    arg_max(status_desc, (updated_date, process_status, TRY_CAST(spark_job_id AS DECIMAL(38,0)))) AS status_desc,
    arg_max(spark_job_id, (updated_date, process_status, TRY_CAST(spark_job_id AS DECIMAL(38,0)))) AS spark_job_id,
    max(updated_date) AS updated_date, count(*) AS events
FROM feed_events GROUP BY gstn_l2_seq_id
