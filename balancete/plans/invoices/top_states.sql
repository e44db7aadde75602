-- uses: conform_headers, revenue_by_state
SELECT
    row_number() OVER (ORDER BY soma_nota_fiscal DESC, uf_emitente)::INTEGER AS place,
    *,
    (
        SELECT min(chave_acesso) FROM conform_headers
        WHERE uf_emitente = billed.uf_emitente AND valor_nota_fiscal = maior_valor_nota_fiscal
    ) AS chave_acesso
FROM revenue_by_state billed
WHERE uf_emitente IS NOT NULL AND soma_nota_fiscal IS NOT NULL
QUALIFY place <= 5
