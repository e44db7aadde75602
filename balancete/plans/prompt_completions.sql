SELECT
    conv_id,
    turn,
    len(pieces)::INTEGER AS piece_count,
    CASE
        WHEN len(pieces) = 0 THEN 'Não foi possível gerar uma resposta para o prompt.'
        ELSE array_to_string(pieces, '')
    END AS reply
FROM (SELECT *, string_split(text, chr(10))[2:] AS pieces FROM conversations)
WHERE role = 'user' AND text IS NOT NULL
