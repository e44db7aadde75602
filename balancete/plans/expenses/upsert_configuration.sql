WITH changed AS (
    SELECT (SELECT coalesce(min(id), 1) FROM configurations) AS id, prompt, request_id
    FROM api_requests
    WHERE operacao = 'configure' AND prompt IS NOT NULL
    ORDER BY request_id DESC
    LIMIT 1
)
SELECT * FROM changed
UNION ALL
SELECT id, prompt, NULL FROM configurations ANTI JOIN changed USING (id)
