-- Weekly units per chart title: physical sums rounded, download rows rounded then summed.
with facts as (
    select distinct f.*, a.archive_no, a.feed, a.run
    from week_facts f
    join articles a on a.country_id = f.country_id and a.app_id = f.app_id and a.article_id = f.article_id
    where f.country_id = 1054 and f.app_id = 12 and f.channel_id in (641, 645) and a.archive_no is not null
)
select period_key, archive_no,
       cast(round(coalesce(sum(units) filter (where feed = 'P' and run = 'DE'), 0), 0) as decimal(18,4)) as phys_units,
       cast(coalesce(sum(round(units, 0)) filter (where feed = 'D' and run = 'DWN'), 0) as decimal(18,4)) as dl_units
from facts group by period_key, archive_no
