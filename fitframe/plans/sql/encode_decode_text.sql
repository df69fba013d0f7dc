WITH characters AS ({{document_characters}}),
vocabulary AS (
    SELECT symbol, row_number() OVER (ORDER BY unicode(symbol)) - 1 AS token_id
    FROM characters WHERE lang = 'en' GROUP BY symbol
),
encoded AS (
    SELECT doc_id, count(*) - count(token_id) AS strangers, string_agg(token_id::VARCHAR, ',' ORDER BY place) AS ids
    FROM characters LEFT JOIN vocabulary USING (symbol) GROUP BY doc_id
)
SELECT doc_id, coalesce(strangers, 0) AS n_unknown, if(n_unknown = 0, coalesce(ids, ''), NULL) AS token_ids,
       if(n_unknown = 0, text, NULL) AS decoded
FROM documents LEFT JOIN encoded USING (doc_id) WHERE text IS NOT NULL
