-- Fact rows failing a test, reasons sorted; of n identical rows, n-1 are repeats.
with facts as (
    select 'T' as grain, * from day_facts
    union all select 'W', * from week_facts
    union all select 'M', * from month_facts
),
numbered as (
    select *, row_number() over (partition by grain, period_key, country_id, app_id, retailer_id, article_id,
                                 sales_feed, channel_id, units, revenue, units_abs, revenue_abs, loaded_at) as copy_no
    from facts
),
tested as (
    select n.*,
           case n.grain
             when 'T' then n.period_key between 10000101 and 99991231
                           and try_strptime(cast(n.period_key as varchar), '%Y%m%d') is not null
             when 'W' then n.period_key >= 100001 and n.period_key % 100 between 1 and
                           week(make_date(cast(n.period_key // 100 as integer), 12, 28))
             when 'M' then n.period_key between 100001 and 999912 and n.period_key % 100 between 1 and 12
             else false
           end as good_period,
           exists (select 1 from articles a where a.country_id = n.country_id and a.app_id = n.app_id
                   and a.article_id = n.article_id) as known_article,
           exists (select 1 from retailers r where r.country_id = n.country_id and r.app_id = n.app_id
                   and r.retailer_id = n.retailer_id) as known_retailer
    from numbered n
),
reasoned as (
    select * exclude (copy_no, good_period, known_article, known_retailer),
           list_sort(list_filter([
               case when not coalesce(good_period, false) then 'bad_period' end,
               case when app_id <> 12 then 'other_app' end,
               case when not known_article then 'unknown_article' end,
               case when not known_retailer then 'unknown_retailer' end,
               case when units is null or revenue is null then 'null_measure' end,
               case when copy_no > 1 then 'repeat' end
           ], lambda x: x is not null)) as reasons
    from tested
)
select * from reasoned where len(reasons) > 0
