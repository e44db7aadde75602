-- uses: conform_headers, conform_items
SELECT
    'notas_fiscais_cabecalho' AS table_name,
    count(*) AS row_count,
    count(DISTINCT chave_acesso) AS key_count
FROM conform_headers
UNION ALL
SELECT 'notas_fiscais_itens', count(*), count(DISTINCT chave_acesso) FROM conform_items
UNION ALL
SELECT 'ativos', count(*), count(DISTINCT matricula) FROM rh_ativos
UNION ALL
SELECT planilha, count(*), count(DISTINCT matricula) FROM rh_ocorrencias GROUP BY planilha
