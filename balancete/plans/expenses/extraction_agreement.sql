-- uses: document_scan, model_extract, conform_register
WITH confirmed AS (
    SELECT DISTINCT ON (imagem_hash) * FROM conform_register
    WHERE status = 'PROCESSADO' ORDER BY imagem_hash, id
),
fields AS (
    SELECT
        kind,
        unnest(['tipo_despesa', 'cnpj', 'data_emissao', 'valor_total']) AS field_name,
        nullif(unnest([
            trim(strip_accents(upper(confirmed.tipo_despesa)), ' '),
            regexp_replace(confirmed.cnpj, '\D', '', 'g'),
            confirmed.data_emissao::VARCHAR,
            confirmed.valor_total::VARCHAR
        ]), '') AS by_person,
        nullif(unnest([
            trim(strip_accents(upper(reading.tipo_despesa)), ' '),
            regexp_replace(reading.cnpj, '\D', '', 'g'),
            CASE WHEN trim(reading.data_emissao, ' ') SIMILAR TO '(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})'
                THEN try_strptime(reading.data_emissao, ['%Y-%m-%d', '%d/%m/%Y'])
            END::DATE::VARCHAR,
            reading.valor_total::VARCHAR
        ]), '') AS by_model
    FROM model_extract reading
    JOIN document_scan USING (upload_id, kind)
    JOIN confirmed USING (imagem_hash)
    WHERE outcome = 'ok'
)
SELECT
    kind,
    field_name,
    count(by_person) AS compared,
    count(*) FILTER (by_model = by_person) AS agreed,
    count(by_person) FILTER (by_model IS NULL) AS model_missing,
    agreed / nullif(compared, 0) AS agreement
FROM fields
GROUP BY kind, field_name
