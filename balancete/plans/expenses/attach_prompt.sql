-- uses: document_scan
SELECT
    upload_id,
    kind,
    if(configured IS NULL, 'default', 'configured') AS prompt_source,
    coalesce(configured, 'default:' || kind) AS prompt
FROM (
    SELECT *, (SELECT nullif(prompt, '') FROM configurations ORDER BY id LIMIT 1) AS configured
    FROM document_scan
)
WHERE kind <> 'unsupported'
