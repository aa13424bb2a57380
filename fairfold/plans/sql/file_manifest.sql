SELECT bundle_id, file_path, sha256(payload) AS sha256, octet_length(payload) AS n_bytes FROM evidence_files
