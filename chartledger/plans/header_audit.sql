-- Products and works whose header count is not exactly one.
select * from (
    select 'product' as level, country_id, app_id, product_id as group_id,
           count(*) as n_articles, count(*) filter (where is_product_header = 1) as n_headers
    from articles group by country_id, app_id, product_id
    union all
    select 'work', country_id, app_id, work_id,
           count(*), count(*) filter (where is_work_header = 1)
    from articles where work_id is not null and work_id <> '0'
    group by country_id, app_id, work_id
) where n_headers <> 1
