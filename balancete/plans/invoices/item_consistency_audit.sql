-- uses: conform_headers, conform_items
SELECT * FROM (
    SELECT
        chave_acesso, numero_produto, quantidade, valor_unitario, valor_total,
        coalesce(abs(quantidade * valor_unitario - valor_total) > 0.01, false) AS wrong_total,
        coalesce((
            SELECT bool_and(
                (
                    h.modelo, h.serie, h.numero, h.natureza_operacao, h.data_emissao,
                    h.cpf_cnpj_emitente, h.razao_social_emitente, h.inscricao_estadual_emitente,
                    h.uf_emitente, h.municipio_emitente, h.cnpj_destinatario, h.nome_destinatario,
                    h.uf_destinatario, h.indicador_ie_destinatario, h.destino_operacao,
                    h.consumidor_final, h.presenca_comprador
                ) IS DISTINCT FROM (
                    i.modelo, i.serie, i.numero, i.natureza_operacao, i.data_emissao,
                    i.cpf_cnpj_emitente, i.razao_social_emitente, i.inscricao_estadual_emitente,
                    i.uf_emitente, i.municipio_emitente, i.cnpj_destinatario, i.nome_destinatario,
                    i.uf_destinatario, i.indicador_ie_destinatario, i.destino_operacao,
                    i.consumidor_final, i.presenca_comprador
                )
            )
            FROM conform_headers h
            WHERE h.chave_acesso = i.chave_acesso
        ), false) AS header_mismatch
    FROM conform_items i
)
WHERE wrong_total OR header_mismatch
