-- corrupt_counts: malformed lines per manifest file as code 12.
WITH named AS (
    SELECT r.*,
           CASE WHEN starts_with(source_file, 'file:/data/inbound/sft016/')
                THEN url_decode(substr(source_file, 27)) END AS file_name
    FROM stmt_rows r
)
SELECT f.meta_info_seq_id, 12 AS vldtn_id, count(*) AS rec_count
FROM named n JOIN stmt_files f ON n.file_name = f.dcrypt_file_name
WHERE n.bad_line IS NOT NULL
GROUP BY f.meta_info_seq_id
