-- uses: document_intake_check
WITH saved AS (
    SELECT
        upload_id,
        (SELECT coalesce(max(id), 0) FROM invoice_register)
            + row_number() OVER (ORDER BY upload_id) AS id,
        tipo_despesa, cnpj, data_emissao, valor_total,
        'PENDENTE' AS status
    FROM (
        SELECT DISTINCT ON (imagem_hash) * FROM document_intake_check
        WHERE outcome = 'new' ORDER BY imagem_hash, upload_id
    )
)
SELECT
    upload_id,
    kind,
    imagem_hash,
    CASE
        WHEN saved.id IS NOT NULL THEN 'saved'
        WHEN outcome IN ('known', 'new') THEN 'duplicate'
        ELSE outcome
    END AS outcome,
    saved.* EXCLUDE (upload_id)
FROM document_intake_check LEFT JOIN saved USING (upload_id)
