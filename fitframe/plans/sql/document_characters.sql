-- One row per character of every text, with its 0-based place in the document.
SELECT doc_id, lang, generate_subscripts(symbols, 1) - 1 AS place, unnest(symbols) AS symbol
FROM (SELECT doc_id, lang, string_split(text, '') AS symbols FROM documents WHERE text <> '')
