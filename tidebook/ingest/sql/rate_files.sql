-- The rate files with their array entries; null if a file holds no complete array.
SELECT file_path, arrived_at,
       CASE WHEN json_valid(header[1]) AND regexp_matches(header[1], '^\s*\[')
            THEN json_extract(header[1], '$[*]') END AS entries
FROM named_files WHERE is_rate_file
