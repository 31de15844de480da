WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE embedding IS NOT NULL
      AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT q.vec_id AS query_id,
       (row_number() OVER (
           PARTITION BY q.vec_id ORDER BY list_inner_product(q.vector, c.vector) DESC, c.vec_id
       ))::INTEGER AS rank,
       c.vec_id,
       list_inner_product(q.vector, c.vector)::BIGINT AS score
FROM vectors AS q
JOIN vectors AS c ON q.vec_id <> c.vec_id
WHERE q.vec_id % 100 = 0
QUALIFY rank <= 10
