-- uses: register_history
WITH free_adds AS (
    SELECT DISTINCT *
    FROM api_requests request
    WHERE operacao = 'add' AND NOT EXISTS (
        FROM register_history JOIN invoice_register holder USING (id)
        WHERE holder.imagem_hash = request.imagem_hash
            AND (to_request IS NULL OR to_request > request.request_id)
    )
),
accepted AS (
    FROM free_adds
    QUALIFY imagem_hash IS NULL OR request_id = min(request_id) OVER (PARTITION BY imagem_hash)
)
SELECT latest.* EXCLUDE (version_no, from_request, to_request, ended_by), imagem_hash
FROM register_history latest JOIN invoice_register USING (id)
WHERE to_request IS NULL
UNION ALL
SELECT
    (SELECT coalesce(max(id), 0) FROM invoice_register) + row_number() OVER (ORDER BY request_id),
    tipo_despesa, cnpj, data_emissao, valor_total, 'PROCESSADO', imagem_hash
FROM accepted
