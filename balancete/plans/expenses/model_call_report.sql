SELECT
    service,
    replied_at::DATE AS call_day,
    count(*) AS calls,
    count(DISTINCT upload_id) AS upload_count,
    count(*) FILTER (NOT succeeded) AS failed,
    count(*) FILTER (NOT succeeded_before) AS retries,
    count(*) FILTER (succeeded_before) AS wasted,
    coalesce(sum(TRY_CAST(tokens AS BIGINT)) FILTER (
        succeeded AND json_type(tokens) IN ('BIGINT', 'UBIGINT')
    ), 0)::BIGINT AS total_tokens
FROM (
    SELECT
        *,
        http_status IS NOT DISTINCT FROM 200 AS succeeded,
        bool_or(succeeded) OVER (
            PARTITION BY upload_id, service ORDER BY reply_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS succeeded_before,
        json_extract(TRY_CAST(body AS JSON), '$.usage.total_tokens') AS tokens
    FROM model_replies
)
GROUP BY 1, 2
