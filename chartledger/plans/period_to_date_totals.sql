-- Month, year-to-date and fiscal-year-to-date totals for every month with facts.
with months as (select distinct period_key as m from month_facts),
spans as (
    select m, 'month' as span, m as first from months
    union all select m, 'ytd', (m // 100) * 100 + 1 from months
    union all select m, 'fytd', case when m % 100 >= 4 then (m // 100) * 100 + 4 else (m // 100 - 1) * 100 + 4 end
    from months
),
facts as (select distinct * from month_facts where app_id = 12),
matched as (
    select f.period_key, f.country_id, a.product_id, f.channel_id, f.units, coalesce(f.revenue, 0) as revenue
    from facts f
    join articles a on a.country_id = f.country_id and a.app_id = f.app_id and a.article_id = f.article_id
)
select s.m as month, s.span, x.country_id, x.product_id, x.channel_id,
       cast(sum(x.units) as decimal(18,4)) as units, cast(sum(x.revenue) as decimal(18,4)) as revenue
from matched x join spans s on x.period_key between s.first and s.m
group by all
