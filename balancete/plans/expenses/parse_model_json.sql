-- uses: response_text
WITH candidates AS (
    SELECT
        *,
        TRY_CAST(if(
            contains(reply_text, '```json'),
            regexp_extract(reply_text, '(?s)```json(.*?)(```|$)', 1),
            reply_text
        ) AS JSON) AS candidate
    FROM response_text
),
objects AS (
    SELECT *, if(json_type(candidate) = 'OBJECT', candidate, NULL) AS fields FROM candidates
)
SELECT
    reply_id,
    upload_id,
    fields IS NOT NULL AS parsed,
    if(NOT json_exists(fields, '$.tipo_despesa'), '', fields ->> '$.tipo_despesa') AS tipo_despesa,
    fields ->> '$.cnpj' AS cnpj,
    fields ->> '$.data' AS data_emissao,
    CASE WHEN trim(fields ->> '$.valor', ' ') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
        THEN TRY_CAST(fields ->> '$.valor' AS DECIMAL(18, 2)) END AS valor_total
FROM objects
