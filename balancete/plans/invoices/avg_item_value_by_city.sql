-- uses: conform_headers, conform_items
SELECT
    upper(header.municipio_emitente) AS municipio,
    count(valor_total) AS item_count,
    sum(valor_total)::DOUBLE / count(valor_total) AS media_valor_item
FROM conform_headers header LEFT JOIN conform_items USING (chave_acesso)
WHERE header.municipio_emitente IS NOT NULL
GROUP BY 1
