SELECT
    reply_id,
    upload_id,
    CASE
        WHEN words && ['ALIMENTACAO', 'RESTAURANTE', 'REFEICAO'] THEN 'Alimentação'
        WHEN words && ['ALUGUEL'] THEN 'Aluguel'
        WHEN words && ['COMBUSTIVEL', 'GASOLINA', 'ETANOL', 'DIESEL', 'GNV'] THEN 'Combustível'
        WHEN words && ['ENERGIA', 'ELETRICA'] THEN 'Energia'
        WHEN words && ['ESCRITORIO', 'PAPELARIA'] THEN 'Escritório'
        WHEN words && ['INTERNET'] THEN 'Internet'
        WHEN words && ['TELEFONE', 'TELEFONIA', 'CELULAR', 'OI', 'CLARO', 'TIM'] THEN 'Telefone'
        ELSE ''
    END AS tipo_despesa
FROM (
    SELECT *, regexp_extract_all(strip_accents(upper(body)), '[A-Z0-9]+') AS words
    FROM model_replies
)
WHERE service = 'ocr' AND http_status = 200
