-- uses: conform_headers
SELECT
    chave_acesso, data_hora_evento, evento_mais_recente, valor_nota_fiscal, data_emissao,
    uf_emitente,
    coalesce(upper(evento_mais_recente) LIKE 'CANCELAMENTO%', false) AS cancelled,
    count(*) OVER (PARTITION BY chave_acesso) AS versions
FROM conform_headers
WHERE chave_acesso IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY chave_acesso
    ORDER BY data_hora_evento DESC NULLS LAST, evento_mais_recente DESC NULLS LAST,
        valor_nota_fiscal DESC NULLS LAST, data_emissao DESC NULLS LAST, uf_emitente DESC NULLS LAST
)
