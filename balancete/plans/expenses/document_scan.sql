SELECT
    upload_id,
    CASE
        WHEN lower(content_type) IN ('text/xml', 'application/xml') THEN 'xml'
        WHEN lower(content_type) LIKE 'image/%' THEN 'image'
        WHEN lower(content_type) = 'application/pdf' THEN 'pdf'
        ELSE 'unsupported'
    END AS kind,
    octet_length(content) AS size_bytes,
    md5(content) AS imagem_hash,
    min(upload_id) FILTER (content IS NOT NULL) OVER (PARTITION BY md5(content)) AS first_upload_id
FROM uploads
