SELECT
    if(trim(chave_acesso, ' ') = '', NULL, chave_acesso) AS chave_acesso,
    if(trim(modelo, ' ') = '', NULL, modelo) AS modelo,
    if(trim(serie, ' ') = '', NULL, serie) AS serie,
    if(trim(numero, ' ') = '', NULL, numero) AS numero,
    if(trim(natureza_operacao, ' ') = '', NULL, natureza_operacao) AS natureza_operacao,
    CASE WHEN trim(data_emissao, ' ')
            SIMILAR TO '(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})( \d\d:\d\d:\d\d)?'
        THEN try_strptime(data_emissao, ['%Y-%m-%d %X', '%d/%m/%Y %X', '%Y-%m-%d', '%d/%m/%Y'])
    END AS data_emissao,
    if(trim(evento_mais_recente, ' ') = '', NULL, evento_mais_recente) AS evento_mais_recente,
    CASE WHEN trim(data_hora_evento, ' ')
            SIMILAR TO '(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})( \d\d:\d\d:\d\d)?'
        THEN try_strptime(data_hora_evento, ['%Y-%m-%d %X', '%d/%m/%Y %X', '%Y-%m-%d', '%d/%m/%Y'])
    END AS data_hora_evento,
    if(trim(cpf_cnpj_emitente, ' ') = '', NULL, cpf_cnpj_emitente) AS cpf_cnpj_emitente,
    if(trim(razao_social_emitente, ' ') = '', NULL, razao_social_emitente)
        AS razao_social_emitente,
    if(trim(inscricao_estadual_emitente, ' ') = '', NULL, inscricao_estadual_emitente)
        AS inscricao_estadual_emitente,
    if(trim(uf_emitente, ' ') = '', NULL, uf_emitente) AS uf_emitente,
    if(trim(municipio_emitente, ' ') = '', NULL, municipio_emitente) AS municipio_emitente,
    if(trim(cnpj_destinatario, ' ') = '', NULL, cnpj_destinatario) AS cnpj_destinatario,
    if(trim(nome_destinatario, ' ') = '', NULL, nome_destinatario) AS nome_destinatario,
    if(trim(uf_destinatario, ' ') = '', NULL, uf_destinatario) AS uf_destinatario,
    if(trim(indicador_ie_destinatario, ' ') = '', NULL, indicador_ie_destinatario)
        AS indicador_ie_destinatario,
    if(trim(destino_operacao, ' ') = '', NULL, destino_operacao) AS destino_operacao,
    if(trim(consumidor_final, ' ') = '', NULL, consumidor_final) AS consumidor_final,
    if(trim(presenca_comprador, ' ') = '', NULL, presenca_comprador) AS presenca_comprador,
    CASE WHEN trim(valor_nota_fiscal, ' ') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
        THEN TRY_CAST(trim(valor_nota_fiscal, ' ') AS DECIMAL(18, 2)) END AS valor_nota_fiscal
FROM nf_cabecalho
