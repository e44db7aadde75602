-- uses: conform_headers
-- Typed headers with the normalised tax ids of both parties.
SELECT
    * EXCLUDE (seller, buyer),
    repeat('0', 14 - length(seller)) || seller AS issuer,
    repeat('0', 14 - length(buyer)) || buyer AS recipient
FROM (
    SELECT
        *,
        nullif(regexp_replace(cpf_cnpj_emitente, '\D', '', 'g'), '') AS seller,
        nullif(regexp_replace(cnpj_destinatario, '\D', '', 'g'), '') AS buyer
    FROM conform_headers
)
