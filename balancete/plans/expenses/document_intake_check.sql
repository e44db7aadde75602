-- uses: document_scan, model_extract, register_by_hash, conform_register
WITH judged AS (
    SELECT
        upload_id,
        kind,
        imagem_hash,
        CASE
            WHEN kind = 'unsupported' THEN 'unsupported'
            WHEN imagem_hash IS NULL THEN 'no_content'
            WHEN imagem_hash IN (SELECT imagem_hash FROM register_by_hash) THEN 'known'
            WHEN model_extract.outcome <> 'ok' THEN 'failed'
            ELSE 'new'
        END AS outcome
    FROM document_scan LEFT JOIN model_extract USING (upload_id, kind)
)
SELECT
    judged.*, id, known.tipo_despesa, known.cnpj, known.data_emissao, typed.valor_total,
    known.status
FROM judged JOIN register_by_hash known USING (imagem_hash) JOIN conform_register typed USING (id)
WHERE outcome = 'known'
UNION ALL BY NAME
SELECT judged.*, tipo_despesa, cnpj, data_emissao, valor_total, 'CHECKING' AS status
FROM judged JOIN model_extract USING (upload_id)
WHERE judged.outcome = 'new'
UNION ALL BY NAME
SELECT * FROM judged WHERE outcome NOT IN ('known', 'new')
