SELECT
    count(*) AS quantidade_notas_fiscais,
    count(DISTINCT chave_acesso) FILTER (trim(chave_acesso, ' ') <> '') AS distinct_keys,
    count(*) FILTER (coalesce(trim(chave_acesso, ' '), '') = '') AS rows_without_key
FROM nf_cabecalho
