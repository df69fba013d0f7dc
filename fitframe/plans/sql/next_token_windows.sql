WITH tokens AS ({{corpus_tokens}}),
possible AS (SELECT * FROM tokens QUALIFY place + 128 <= max(place) OVER (PARTITION BY doc_id, split)),
starts AS (
    SELECT split, doc_id, place, corpus_place,
           row_number() OVER (PARTITION BY split ORDER BY corpus_place) - 1 AS number
    FROM possible
),
draws AS (
    SELECT split, batch::INT AS batch, slot::INT AS slot,
           ('0x' || substr(md5('1337:' || split || ':' || batch || ':' || slot), 1, 13))::BIGINT % n AS number
    FROM (SELECT split, count(*) AS n FROM starts GROUP BY split), range(200) AS batches(batch),
           range(64) AS slots(slot)
),
wanted AS MATERIALIZED (
    SELECT split, batch, slot, doc_id, place AS doc_offset, corpus_place + unnest(range(129)) AS corpus_place
    FROM draws JOIN starts USING (split, number)
),
windows AS (
    SELECT w.split, batch, slot, w.doc_id, doc_offset, list(token_id ORDER BY corpus_place) AS ids
    FROM wanted AS w JOIN tokens USING (corpus_place) GROUP BY ALL
)
SELECT split, batch, slot, doc_id, doc_offset, array_to_string(ids[:128], ',') AS x_ids,
       array_to_string(ids[2:], ',') AS y_ids
FROM windows
