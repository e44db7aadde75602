-- uses: parse_model_json
-- Every tax id that occurs anywhere, and whether both its check digits are right.
WITH numbers AS (
    SELECT tax_id, regexp_extract_all(tax_id, '\d')::INTEGER[] AS digits
    FROM (
        SELECT unnest([cpf_cnpj_emitente, cnpj_destinatario]) AS tax_id FROM nf_cabecalho
        UNION SELECT cnpj FROM invoice_register
        UNION SELECT cnpj FROM api_requests
        UNION SELECT cnpj FROM parse_model_json
    )
),
remainders AS (
    SELECT
        *,
        list_sum([digits[i] * [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2][i] FOR i IN range(1, 13)])
            % 11 AS first_rest,
        list_sum([digits[i] * [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2][i] FOR i IN range(1, 14)])
            % 11 AS second_rest
    FROM numbers
)
SELECT
    tax_id,
    coalesce(
        len(digits) = 14
            AND list_sum(digits) > 0
            AND digits[13] = if(first_rest < 2, 0, 11 - first_rest)
            AND digits[14] = if(second_rest < 2, 0, 11 - second_rest),
        false
    ) AS valid
FROM remainders
