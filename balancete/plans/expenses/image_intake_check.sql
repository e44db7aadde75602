-- uses: model_extract, register_by_hash
SELECT
    uploads.upload_id,
    md5(content) AS imagem_hash,
    CASE
        WHEN coalesce(content_type, '') NOT LIKE 'image/%' THEN 'not_image'
        WHEN content IS NULL THEN 'no_content'
        WHEN reading.upload_id IS NULL THEN 'failed'
        WHEN known.id IS NOT NULL THEN 'known'
        ELSE 'new'
    END AS outcome,
    reading.cnpj,
    reading.data_emissao,
    reading.valor_total,
    CASE WHEN reading.upload_id IS NOT NULL THEN if(known.id IS NULL, 'CHECKING', known.status) END
        AS status
FROM uploads
LEFT JOIN model_extract reading
    ON reading.upload_id = uploads.upload_id
    AND reading.outcome = 'ok'
    AND content_type LIKE 'image/%'
LEFT JOIN register_by_hash known ON known.imagem_hash = md5(content)
