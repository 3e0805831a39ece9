-- with_source_path: manifest-relative file name of each source URI.
SELECT DISTINCT source_file,
       CASE WHEN starts_with(source_file, 'file:/data/inbound/sft016/')
            THEN url_decode(substr(source_file, 27)) END AS file_name
FROM stmt_rows
