-- Daily cross-channel singles report for each of the newest {k} loaded German
-- days, every day ranked alone: the day's units per channel, since-release
-- units (weekly history through each channel's cutoff week plus the days
-- after it), ranked by the day's revenue over all works.
with params as (
    select distinct period_key as d from loads where grain = 'T' and country_id = 1054 and app_id = 12
      and {valid_day}
    order by d desc limit {k}
),
arts as (
    select * from articles
    where country_id = 1054 and app_id = 12 and main_format = '{main_format}' and run in ('DE', 'DWN')
      and coalesce(source, '') <> 'MA' and is_non_music = 0
      and nullif(work_id, '') is not null and work_id <> '0'
      and nullif(archive_no, '') is not null and length(archive_no) < 12
      and article_id not in (select article_id from blocked_articles)
),
panel as (
    select country_id, app_id, retailer_id from retailers
    where country_id = 1054 and app_id = 12 and panel_group is not null and panel_group not in (243, 361, 2)
),
day_rows as (
    select f.period_key, a.work_id, f.channel_id, f.units, coalesce(f.revenue, 0) as revenue
    from (select distinct * from day_facts where country_id = 1054 and app_id = 12 and channel_id in (641, 645, 646, 647)) f
    join arts a using (country_id, app_id, article_id)
    join panel r using (country_id, app_id, retailer_id)
),
week_rows as (
    select f.period_key, a.work_id, f.channel_id, f.units
    from (select distinct * from week_facts where country_id = 1054 and app_id = 12 and channel_id in (641, 645, 646, 647)) f
    join arts a using (country_id, app_id, article_id)
    join panel r using (country_id, app_id, retailer_id)
),
feeds(channel_id, feed) as (values (641, 'P'), (645, 'D'), (646, 'S'), (647, 'S')),
cutoffs as (
    select p.d, c.channel_id,
           least(
               isoyear(strptime(cast(p.d as varchar), '%Y%m%d')::date - 3)::int * 100
               + week(strptime(cast(p.d as varchar), '%Y%m%d')::date - 3)::int,
               (select max(period_key) from loads l
                where l.grain = 'W' and l.country_id = 1054 and l.app_id = 12 and l.feed = c.feed)
           ) as cutoff_week
    from feeds c, params p
),
cut_ends as (
    select d, channel_id, cutoff_week,
           cast(strftime(date_trunc('week', make_date(cutoff_week // 100, 1, 4))
                         + to_days(cast(((cutoff_week % 100) - 1) * 7 + 3 as integer)), '%Y%m%d') as integer) as week_end_key
    from cutoffs
),
since_release as (
    select c.d, w.work_id, w.channel_id, w.units from week_rows w join cut_ends c using (channel_id)
    where w.period_key <= c.cutoff_week
    union all
    select c.d, t.work_id, t.channel_id, t.units from day_rows t join cut_ends c using (channel_id)
    where t.period_key > c.week_end_key and t.period_key <= c.d
),
sr as (
    select d, work_id,
           sum(case when channel_id = 641 then units else 0 end) as p,
           sum(case when channel_id = 645 then units else 0 end) as dl,
           sum(case when channel_id = 646 then units else 0 end) as pr,
           sum(case when channel_id = 647 then units else 0 end) as fr
    from since_release group by d, work_id
),
works as (select distinct work_id from arts),
day as (
    select p.d, w.work_id,
           coalesce(sum(case when t.channel_id = 641 then t.units end), 0) as p,
           coalesce(sum(case when t.channel_id = 645 then t.units end), 0) as dl,
           coalesce(sum(case when t.channel_id = 646 then t.units end), 0) as pr,
           coalesce(sum(case when t.channel_id = 647 then t.units end), 0) as fr,
           coalesce(sum(t.revenue), 0) as rev
    from works w cross join params p
    left join day_rows t on t.work_id = w.work_id and t.period_key = p.d
    group by p.d, w.work_id
),
ranked as (
    select *, row_number() over (partition by d order by rev desc, work_id asc) as rank from day
),
header_ids as (
    select work_id, min(article_id) as article_id from articles
    where country_id = 1054 and app_id = 12 and is_work_header = 1 and run in ('DE', 'DWN')
      and article_id not in (select article_id from blocked_articles)
    group by work_id
),
headers as (
    select h.work_id, a.ean, a.artist, a.title, a.distributor, a.firm_code, a.label, a.distributor_short, a.genre,
           a.release_date_raw
    from header_ids h join articles a on a.country_id = 1054 and a.app_id = 12 and a.article_id = h.article_id
)
select cast(r.d as integer) as period_key, cast(r.rank as integer) as rank, r.work_id, h.ean, h.artist, h.title, h.distributor, h.firm_code, h.label,
       h.distributor_short, h.genre,
       case when h.release_date_raw in ('00000000', '0', '1') then '01.01.1980'
            else strftime(try_strptime(h.release_date_raw, '%Y%m%d'), '%d.%m.%Y') end as release_date,
       cast(r.p as decimal(18,4)) as day_units_physical, cast(r.dl as decimal(18,4)) as day_units_download,
       cast(r.pr + r.fr as decimal(18,4)) as day_units_streams,
       cast(r.pr as decimal(18,4)) as day_units_premium, cast(r.fr as decimal(18,4)) as day_units_free,
       cast(s.p as decimal(18,4)) as sr_units_physical, cast(s.dl as decimal(18,4)) as sr_units_download,
       cast(s.pr + s.fr as decimal(18,4)) as sr_units_streams,
       cast(s.pr as decimal(18,4)) as sr_units_premium, cast(s.fr as decimal(18,4)) as sr_units_free
from ranked r join sr s on s.d = r.d and s.work_id = r.work_id join headers h on h.work_id = r.work_id
