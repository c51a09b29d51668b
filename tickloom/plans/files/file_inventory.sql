SELECT if(contains(path, '/'), split_part(path, '/', 1), '') AS area,
    if(contains(file_name, '_'), upper(split_part(file_name, '_', 1)), '') AS symbol,
    count(*) AS files,
    count(*) FILTER (ends_with(path, '.csv')) AS csv_files,
    sum(size_bytes)::BIGINT AS total_bytes,
    max(modified_at) AS newest_at,
    last(path ORDER BY modified_at, path) AS newest_path
FROM (SELECT *, split_part(path, '/', -1) AS file_name FROM data_files)
GROUP BY area, symbol
