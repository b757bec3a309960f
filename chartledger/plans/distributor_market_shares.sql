-- Shares per week and year to date; null distributors count as one.
with f as (
    select f.period_key, f.country_id, f.channel_id, a.distributor, coalesce(f.units, 0) as units, coalesce(f.revenue, 0) as revenue
    from (select distinct * from week_facts where app_id = 12 and channel_id in (641, 645, 646, 647)) f
    join articles a using (country_id, app_id, article_id)
    join retailers r using (country_id, app_id, retailer_id)
    where (a.source is null or a.source <> 'MA') and a.is_non_music = 0
      and (f.country_id <> 1054 or (r.panel_group is not null and r.panel_group not in (243, 361, 2)))
),
w as (select distinct period_key, country_id, channel_id from f),
g as (
    select w.period_key, w.country_id, w.channel_id, f.distributor,
           sum(case when f.period_key = w.period_key then units else 0 end) as units,
           sum(case when f.period_key = w.period_key then revenue else 0 end) as revenue,
           sum(units) as ytd_units, sum(revenue) as ytd_revenue
    from w join f on f.country_id = w.country_id and f.channel_id = w.channel_id
        and f.period_key <= w.period_key and f.period_key // 100 = w.period_key // 100
    group by all
)
select *,
       cast(units as double) / nullif(cast(sum(units) over m as double), 0) as unit_share,
       cast(revenue as double) / nullif(cast(sum(revenue) over m as double), 0) as revenue_share,
       cast(ytd_units as double) / nullif(cast(sum(ytd_units) over m as double), 0) as ytd_unit_share,
       cast(ytd_revenue as double) / nullif(cast(sum(ytd_revenue) over m as double), 0) as ytd_revenue_share
from g window m as (partition by period_key, country_id, channel_id)
