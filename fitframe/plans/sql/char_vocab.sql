SELECT (row_number() OVER (ORDER BY unicode(symbol)) - 1)::INT AS token_id, unicode(symbol) AS code_point, symbol,
       count(*) AS n_occurrences
FROM ({{document_characters}}) GROUP BY symbol
