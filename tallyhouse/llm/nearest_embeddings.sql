with vectors as (
    select vec_id, list_transform(embedding, lambda x: floor(256 * x::double)) as vector
    from embeddings
    where len(list_filter(embedding, lambda x: x is null or not isfinite(x))) = 0
),
scores as (
    select query.vec_id as query_id, candidate.vec_id,
           list_inner_product(query.vector, candidate.vector)::bigint as score
    from vectors query
    join vectors candidate on candidate.vec_id <> query.vec_id
    where query.vec_id % 50 = 0
)
select query_id, (row_number() over (partition by query_id order by score desc, vec_id))::int as rank, vec_id, score
from scores
qualify rank <= 5
