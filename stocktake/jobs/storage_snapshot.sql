SELECT * FROM ${storage_summary}
