SELECT regexp_replace(path, '/[^/]*$', '') AS folder, count(*) AS files,
       sum(size_bytes)::BIGINT AS total_bytes, count(*) FILTER (size_bytes < 16777216) AS small_files,
       max(modified_at) AS last_modified_at,
       greatest(ceil(total_bytes / 134217728), 1)::BIGINT AS target_files,
       small_files >= 2 AND files > target_files AS needs_compaction
FROM object_listing
WHERE starts_with(path, 'lake/') AND ends_with(path, '.parquet')
  AND left(string_split(path, '/')[-1], 1) NOT IN ('.', '_')
GROUP BY 1
