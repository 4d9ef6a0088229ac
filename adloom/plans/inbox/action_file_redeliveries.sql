SELECT path, first_value(path) OVER same_bytes AS original_path,
       octet_length(content) AS size_bytes,
       (epoch_us(modified_at) - epoch_us(first_value(modified_at) OVER same_bytes)) // 1000000
           AS delay_seconds
FROM inbox_files
WHERE starts_with(path, 'inbox/actions_') AND ends_with(path, 'zip') AND octet_length(content) > 0
WINDOW same_bytes AS (PARTITION BY content ORDER BY modified_at, path)
QUALIFY path <> original_path
