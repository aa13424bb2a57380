SELECT DISTINCT file_id, octet_length(payload) AS actual_bytes, sha256(payload) AS actual_sha256,
       CASE WHEN payload IS NULL THEN 'missing'
            WHEN actual_bytes < min_bytes THEN 'too_small'
            WHEN actual_sha256 != expected_sha256 THEN 'hash_changed'
            ELSE 'ok' END AS status
FROM source_files
