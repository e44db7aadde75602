-- uses: document_scan, first_replies, parse_model_json
SELECT
    image.upload_id,
    length(ocr.body)::INTEGER AS ocr_chars,
    CASE
        WHEN ocr.body IS NULL THEN 'no_text'
        WHEN chat.reply_id IS NULL THEN 'no_reply'
        WHEN parsed THEN 'ok'
        ELSE 'bad_reply'
    END AS outcome,
    cnpj, data_emissao, valor_total,
    if(parsed, 'CHECKING', NULL) AS status
FROM document_scan image
LEFT JOIN first_replies ocr ON ocr.upload_id = image.upload_id AND ocr.service = 'ocr'
LEFT JOIN first_replies chat
    ON chat.upload_id = image.upload_id AND chat.service = 'chat' AND ocr.body IS NOT NULL
LEFT JOIN parse_model_json reading ON reading.reply_id = chat.reply_id
WHERE kind = 'image' AND imagem_hash IS NOT NULL
