with sold as (
    select distinct f.*, a.distributor, a.display_code
    from week_facts f
    join articles a on a.country_id = f.country_id and a.app_id = f.app_id and a.article_id = f.article_id
    join retailers r on r.country_id = f.country_id and r.app_id = f.app_id and r.retailer_id = f.retailer_id
    where f.country_id = 1013 and f.app_id = 12 and f.channel_id = 645 and a.feed = 'D' and a.run = 'DWN' and a.source is distinct from 'MA'
), cells as (
    select o.recipient, s.period_key, s.distributor, s.display_code, sum(coalesce(s.revenue, 0)) as revenue,
           coalesce(s.display_code in (select trim(code) from ownership w where w.recipient = o.recipient and w.key_kind = 'display'), false) as own
    from sold s cross join (select distinct recipient from ownership) o
    group by all
), totals as (
    select recipient, period_key, distributor, coalesce(sum(revenue) filter (own), 0) as own_revenue, sum(revenue) as total,
           count(*) filter (not own and revenue <> 0) as rivals,
           max(coalesce(display_code, '<none>')) filter (not own and revenue <> 0) as rival
    from cells group by all
), weeks as (
    select recipient, period_key, count(distinct rival) filter (rivals = 1) = 1 as one, count(*) filter (rivals > 1) as covers,
           sum(own_revenue) as own_revenue, sum(total) as total
    from totals group by all
), ordered as (
    select t.*, w.one,
           row_number() over (partition by t.recipient, t.period_key order by t.rivals > 1 desc, t.total, t.distributor nulls last) as place
    from totals t join weeks w using (recipient, period_key)
)
select recipient, period_key, 1 as level, distributor, cast(own_revenue as decimal(18,4)) as own_revenue,
       cast(case when rivals = 1 or (one and rivals > 1 and place = 1) then null else total end as decimal(18,4)) as total_revenue
from ordered
union all
select recipient, period_key, 0, null, cast(own_revenue as decimal(18,4)),
       cast(case when one and covers = 0 then null else total end as decimal(18,4))
from weeks
