SELECT duplicate_id, keep_id, country_code, name, ascii_name FROM c_dedup_map
