-- Since-release units and revenue per country, work and channel through the
-- newest loaded German day: weekly facts through the cutoff week plus daily
-- facts after that week's Thursday.
with params as (
    select (select max(period_key) from loads where grain = 'T' and country_id = 1054 and app_id = 12) as d
),
arts as (
    select country_id, app_id, article_id, work_id from articles
    where app_id = 12 and coalesce(source, '') <> 'MA' and is_non_music = 0
      and nullif(work_id, '') is not null and work_id <> '0'
      and nullif(archive_no, '') is not null and length(archive_no) < 12
),
feeds(channel_id, feed) as (values (641, 'P'), (641, 'I'), (645, 'D'), (646, 'S'), (647, 'S')),
loaded as (
    select l.country_id, f.channel_id, max(l.period_key) as loaded_week
    from loads l join feeds f on f.feed = l.feed
    where l.grain = 'W' and l.app_id = 12
    group by 1, 2
),
cutoffs as (
    select country_id, channel_id,
           least(
               isoyear(strptime(cast((select d from params) as varchar), '%Y%m%d')::date - 3)::int * 100
               + week(strptime(cast((select d from params) as varchar), '%Y%m%d')::date - 3)::int,
               loaded_week
           ) as cutoff_week
    from loaded
),
cut_ends as (
    select *,
           cast(strftime(date_trunc('week', make_date(cutoff_week // 100, 1, 4))
                         + to_days(cast(((cutoff_week % 100) - 1) * 7 + 3 as integer)), '%Y%m%d') as integer) as week_end_key
    from cutoffs
),
rows as (
    select f.country_id, a.work_id, f.channel_id, c.cutoff_week, f.units, coalesce(f.revenue, 0) as revenue
    from (select distinct * from week_facts where app_id = 12) f
    join arts a using (country_id, app_id, article_id)
    join cut_ends c using (country_id, channel_id)
    where f.period_key <= c.cutoff_week
    union all
    select f.country_id, a.work_id, f.channel_id, c.cutoff_week, f.units, coalesce(f.revenue, 0) as revenue
    from (select distinct * from day_facts where app_id = 12) f
    join arts a using (country_id, app_id, article_id)
    join cut_ends c using (country_id, channel_id)
    where f.period_key > c.week_end_key and f.period_key <= (select d from params)
)
select country_id, work_id, channel_id, cutoff_week,
       cast(sum(units) as decimal(18,4)) as units, cast(sum(revenue) as decimal(18,4)) as revenue
from rows group by 1, 2, 3, 4
