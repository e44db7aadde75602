SELECT
    reply_id,
    upload_id,
    service,
    nullif(trim(
        array_to_string([piece ->> '$' FOR piece IN pieces IF json_type(piece) = 'VARCHAR'], ''),
        ' ' || chr(9) || chr(10) || chr(13)
    ), '') AS reply_text
FROM (
    SELECT
        *,
        CASE service
            WHEN 'vision' THEN json_extract(TRY_CAST(body AS JSON), '$.blocks[*].text')
            ELSE [json_extract(TRY_CAST(body AS JSON), '$.choices[0].message.content')]
        END AS pieces
    FROM model_replies
    WHERE http_status = 200 AND service IN ('vision', 'chat')
)
