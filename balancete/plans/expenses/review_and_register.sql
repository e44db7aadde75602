-- uses: validate_invoices
WITH saved AS (
    SELECT
        request_id,
        (SELECT coalesce(max(id), 0) FROM invoice_register)
            + row_number() OVER (ORDER BY request_id) AS id,
        tipo_despesa,
        cnpj,
        array_to_string(list_reverse(string_split(data_emissao, '/')), '-') AS data_emissao,
        TRY_CAST(valor_total AS DECIMAL(18, 2)) AS valor_total,
        'PROCESSADO' AS status,
        imagem_hash
    FROM (
        SELECT DISTINCT ON (imagem_hash) *
        FROM api_requests
        JOIN validate_invoices USING (request_id)
        ANTI JOIN invoice_register USING (imagem_hash)
        WHERE reject_reason IS NULL
        ORDER BY imagem_hash, request_id
    )
)
SELECT
    request_id,
    coalesce(reject_reason, if(id IS NULL, 'duplicate', 'saved')) AS outcome,
    saved.* EXCLUDE (request_id)
FROM validate_invoices LEFT JOIN saved USING (request_id)
