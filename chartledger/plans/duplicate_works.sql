with recursive named as (
    select work_id, country_id, app_id, article_id,
           nullif(trim(regexp_replace(lower(isrc), '\s+', ' ', 'g')), '') as isrc,
           nullif(trim(regexp_replace(lower(main_format), '\s+', ' ', 'g')), '') as main_format,
           nullif(trim(regexp_replace(lower(artist), '\s+', ' ', 'g')), '') as artist,
           nullif(trim(regexp_replace(lower(title), '\s+', ' ', 'g')), '') as title
    from articles where app_id = 12 and work_id is not null and trim(work_id) not in ('', '0')
), signs as (
    select distinct work_id, 'i' || isrc as sign from named where isrc is not null
    union select distinct work_id, 'n' || main_format || chr(1) || artist || chr(1) || title from named
    where main_format is not null and artist is not null and title is not null
), links as (
    select distinct a.work_id as a, b.work_id as b from signs a join signs b using (sign)
), reach as (
    select a, b from links
    union
    select r.a, l.b from reach r join links l on l.a = r.b
), groups as (
    select a as work_id, min(b) as group_id, count(*) as n_works from reach group by a having count(*) > 1
), sold as (
    select distinct f.*, n.work_id from week_facts f
    join named n on n.country_id = f.country_id and n.app_id = f.app_id and n.article_id = f.article_id
    where f.app_id = 12
)
select g.work_id, g.group_id, g.n_works,
       cast(coalesce((select sum(coalesce(s.revenue, 0)) from sold s where s.work_id = g.work_id), 0) as decimal(18,4)) as revenue
from groups g
