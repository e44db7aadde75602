-- uses: expense_claims, header_parties, current_invoices
SELECT
    id,
    count(DISTINCT latest.chave_acesso) AS match_count,
    coalesce(min(latest.chave_acesso) FILTER (NOT cancelled), min(latest.chave_acesso))
        AS chave_acesso,
    CASE
        WHEN tax_id IS NULL OR claim.data_emissao IS NULL OR valor_total IS NULL THEN 'incomplete'
        WHEN match_count = 0 THEN 'unmatched'
        WHEN bool_and(cancelled) THEN 'cancelled'
        ELSE 'matched'
    END AS finding
FROM expense_claims claim
LEFT JOIN header_parties header
    ON issuer = tax_id
    AND header.data_emissao::DATE = claim.data_emissao
    AND header.valor_nota_fiscal = valor_total
LEFT JOIN current_invoices latest ON latest.chave_acesso = header.chave_acesso
GROUP BY id, tax_id, claim.data_emissao, valor_total
