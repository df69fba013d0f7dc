-- One row per token of the corpus, with its id, its position in the corpus and its split.
SELECT doc_id, place, code_point, token_id, row_number() OVER (ORDER BY doc_id, place) - 1 AS corpus_place,
       if(corpus_place < 9 * count(*) OVER () // 10, 'train', 'val') AS split
FROM ({{document_characters}}) JOIN ({{char_vocab}}) USING (symbol)
