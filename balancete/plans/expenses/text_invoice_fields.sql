SELECT
    reply_id,
    upload_id,
    [
        regexp_replace(run, '\D', '', 'g')
        FOR run IN regexp_extract_all(spaced, '(?:^|[^A-Z])(?:CNPJ|NPJ|IPJ|PJ|P) *: *([\d./-]+)', 1)
        IF len(regexp_extract_all(run, '\d')) >= 14
    ][1] AS cnpj,
    nullif(regexp_extract(body, '(?:^|\D)(\d\d/\d\d/\d{4})(?:$|\D)', 1), '') AS data_emissao,
    TRY_CAST(replace(replace([
        amount
        FOR amount IN regexp_extract_all(
            spaced, '(?:^|[^A-Z])TOTAL(?:[ :]|R\$)*((?:\d{1,3}(?:\.\d{3})+|\d+),\d+)', 1
        )
        IF amount LIKE '%,__'
    ][-1], '.', ''), ',', '.') AS DECIMAL(18, 2)) AS valor_total
FROM (
    -- A space between a number and a letter keeps one match from using up the start of the next.
    SELECT *, regexp_replace(upper(body), '([\d./-])([A-Z])', '\1 \2', 'g') AS spaced
    FROM model_replies
)
WHERE service = 'ocr' AND http_status = 200
