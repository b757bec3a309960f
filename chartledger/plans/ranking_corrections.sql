-- German weekly download rankings at their first load and now.
with l as (
    select period_key, min(loaded_at) as at from loads
    where grain = 'W' and country_id = 1054 and app_id = 12 and feed = 'D' group by 1
),
f as (
    select f.period_key, a.product_id, f.units, coalesce(f.revenue, 0) as revenue, f.loaded_at <= l.at as early
    from (select distinct * from week_facts where country_id = 1054 and app_id = 12 and channel_id in (641, 645)) f
    join l using (period_key)
    join articles a using (country_id, app_id, article_id)
    join retailers r using (country_id, app_id, retailer_id)
    where a.feed = 'D' and a.run = 'DWN' and (a.source is null or a.source <> 'MA')
      and r.panel_group is not null and r.panel_group not in (240, 243, 2)
),
n as (
    select period_key, product_id, sum(units) as u, sum(revenue) as v,
           row_number() over (partition by period_key order by sum(units) desc, product_id) as rank
    from f group by 1, 2
),
o as (
    select period_key, product_id, sum(units) as u, sum(revenue) as v,
           row_number() over (partition by period_key order by sum(units) desc, product_id) as rank
    from f where early group by 1, 2
)
select n.period_key, n.product_id, o.rank as first_rank, n.rank as now_rank, coalesce(o.u, 0) as first_units, n.u as now_units,
       coalesce(o.v, 0) as first_revenue, n.v as now_revenue
from n left join o on o.period_key = n.period_key and o.product_id is not distinct from n.product_id
where coalesce(o.u, 0) <> n.u or coalesce(o.v, 0) <> n.v
