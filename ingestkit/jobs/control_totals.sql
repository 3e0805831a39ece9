-- control_totals: eight control totals per ledger file.
SELECT meta_info_seq_id, count(*) AS total_rec_count, CAST(sum(intrst_amount) AS BIGINT) AS total_amount,
    count(*) FILTER (WHERE valid_pan_flag = 'Y') AS total_vld_pan_rec_count,
    CAST(coalesce(sum(intrst_amount) FILTER (WHERE valid_pan_flag = 'Y'), 0) AS BIGINT) AS total_vld_pan_amount,
    count(*) FILTER (WHERE status_flag = 'A') AS upd_total_rec_count,
    CAST(coalesce(sum(intrst_amount) FILTER (WHERE status_flag = 'A'), 0) AS BIGINT) AS upd_total_amount,
    count(*) FILTER (WHERE status_flag = 'A' AND valid_pan_flag = 'Y') AS upd_total_vld_pan_rec_count,
    CAST(coalesce(sum(intrst_amount) FILTER (WHERE status_flag = 'A' AND valid_pan_flag = 'Y'), 0) AS BIGINT) AS upd_total_vld_pan_amount
FROM stmt_ledger GROUP BY meta_info_seq_id
