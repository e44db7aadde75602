-- uses: cnpj_checks, validate_br_dates
SELECT DISTINCT
    request_id,
    CASE
        WHEN coalesce(tipo_despesa, '') = '' THEN 'category_missing'
        WHEN coalesce(cnpj, '') = '' THEN 'cnpj_missing'
        WHEN cnpj NOT IN (SELECT tax_id FROM cnpj_checks WHERE valid) THEN 'cnpj_invalid'
        WHEN coalesce(data_emissao, '') = '' THEN 'date_missing'
        WHEN data_emissao NOT IN (SELECT data_emissao FROM validate_br_dates WHERE valid)
            THEN 'date_invalid'
        WHEN NOT trim(valor_total, ' ') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
            OR coalesce(TRY_CAST(valor_total AS DECIMAL(18, 2)), 0) = 0 THEN 'amount_missing'
        WHEN coalesce(imagem_hash, '') = '' THEN 'document_missing'
        WHEN status = 'PROCESSADO' THEN 'already_processed'
    END AS reject_reason
FROM api_requests
WHERE operacao = 'add'
