-- uses: document_intake_check, cnpj_checks
WITH forms AS (
    SELECT
        *,
        CASE
            WHEN outcome NOT IN ('known', 'new') THEN outcome
            WHEN coalesce(tipo_despesa, '') = '' THEN 'category_missing'
            WHEN coalesce(cnpj, '') = '' THEN 'cnpj_missing'
            WHEN cnpj NOT IN (SELECT tax_id FROM cnpj_checks WHERE valid) THEN 'cnpj_invalid'
            WHEN coalesce(data_emissao, '') = '' THEN 'date_missing'
            WHEN NOT regexp_full_match(data_emissao, '\d\d/\d\d/\d{4}')
                OR coalesce(year(try_strptime(data_emissao, '%d/%m/%Y')), 0) < 100
                THEN 'date_invalid'
            WHEN coalesce(valor_total, 0) = 0 THEN 'amount_missing'
            WHEN status = 'PROCESSADO' THEN 'already_processed'
            WHEN outcome = 'known' THEN 'duplicate'
        END AS refusal
    FROM document_intake_check
),
saved AS (
    SELECT
        upload_id,
        (SELECT coalesce(max(id), 0) FROM invoice_register)
            + row_number() OVER (ORDER BY upload_id) AS id,
        tipo_despesa,
        cnpj,
        array_to_string(list_reverse(string_split(data_emissao, '/')), '-') AS data_emissao,
        valor_total,
        'PROCESSADO' AS status
    FROM (
        SELECT DISTINCT ON (imagem_hash) * FROM forms
        WHERE refusal IS NULL ORDER BY imagem_hash, upload_id
    )
)
SELECT
    upload_id,
    imagem_hash,
    coalesce(refusal, if(saved.id IS NULL, 'duplicate', 'saved')) AS outcome,
    saved.* EXCLUDE (upload_id)
FROM forms LEFT JOIN saved USING (upload_id)
