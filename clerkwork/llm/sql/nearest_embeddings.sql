with vectors as (
    select distinct vec_id, list_transform(embedding, lambda x: floor(1024 * x::double)) as vector
    from embeddings
    where len(embedding) = len(list_filter(embedding, lambda x: isfinite(x)))),
scored as (
    select asked.vec_id as query_id, found.vec_id, list_inner_product(asked.vector, found.vector)::bigint as score
    from vectors asked join vectors found on asked.vec_id != found.vec_id
    where asked.vec_id % 100 = 0)
select query_id, row_number() over (partition by query_id order by score desc, vec_id)::int as rank, vec_id, score
from scored
qualify rank <= 10
