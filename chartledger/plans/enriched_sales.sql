-- Every distinct fact row with its article and retailer columns.
with facts as (
    select distinct 'T' as grain, * from day_facts
    union all select distinct 'W', * from week_facts
    union all select distinct 'M', * from month_facts
)
select f.grain, f.period_key, f.country_id, f.app_id, f.retailer_id, f.article_id, f.channel_id, f.sales_feed,
       f.units, f.revenue, a.product_id, a.work_id, a.archive_no, a.feed, a.run, a.main_format, a.media,
       a.firm_code, a.display_code, r.panel_group, r.region_id
from facts f
join articles a on a.country_id = f.country_id and a.app_id = f.app_id and a.article_id = f.article_id
join retailers r on r.country_id = f.country_id and r.app_id = f.app_id and r.retailer_id = f.retailer_id
