SELECT
    conv_id,
    count(*)::INTEGER AS message_count,
    0.7::DOUBLE AS temperature,
    300 AS max_tokens,
    md5(string_agg(role || ':' || text, chr(10) ORDER BY turn NULLS LAST, role, text)) AS reply
FROM conversations
WHERE role IS NOT NULL AND text IS NOT NULL
GROUP BY conv_id
