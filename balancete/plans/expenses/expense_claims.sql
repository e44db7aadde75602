-- uses: conform_register
-- What identifies each registered expense: normalised tax id, day and amount.
SELECT id, repeat('0', 14 - length(digits)) || digits AS tax_id, data_emissao, valor_total
FROM (SELECT *, nullif(regexp_replace(cnpj, '\D', '', 'g'), '') AS digits FROM conform_register)
