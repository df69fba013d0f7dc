SELECT doc_id, split, min(corpus_place) AS start_offset, count(*) AS n_tokens,
       (sum(token_id * corpus_place) - (min(corpus_place) - 1) * sum(token_id))::BIGINT AS checksum
FROM ({{corpus_tokens}}) GROUP BY doc_id, split
