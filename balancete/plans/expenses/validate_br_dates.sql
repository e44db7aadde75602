SELECT
    data_emissao,
    coalesce(year(TRY_CAST(iso_text AS DATE)) >= 100, false) AS valid,
    iso_text,
    count(DISTINCT request_id) AS request_count
FROM (
    SELECT
        *,
        CASE WHEN regexp_full_match(data_emissao, '\d\d/\d\d/\d{4}')
            AND data_emissao[1:2] <= '31' AND data_emissao[4:5] <= '12'
            THEN array_to_string(list_reverse(string_split(data_emissao, '/')), '-')
        END AS iso_text
    FROM api_requests
    WHERE operacao IN ('add', 'update')
)
GROUP BY ALL
