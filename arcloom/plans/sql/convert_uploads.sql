WITH
-- include upload_lines
SELECT upload_id, if(content IS NULL, 'CANNOT_OPEN', coalesce(code, 'CONVERTED')) AS status,
       line_no, n_vertices, n_edges, total_weight
FROM uploads
LEFT JOIN first_errors e ON e.file_id = upload_id
LEFT JOIN totals t ON t.file_id = upload_id
