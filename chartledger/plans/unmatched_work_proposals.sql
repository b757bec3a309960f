-- Articles without a work, compared with every other article by artist and title.
with a as (
    select distinct country_id, article_id, main_format, nullif(work_id, '') as work_id,
           nullif(trim(regexp_replace(lower(artist), '\s+', ' ', 'g')), '') as artist,
           nullif(trim(regexp_replace(lower(title), '\s+', ' ', 'g')), '') as title
    from articles where app_id = 12 and (source is null or source <> 'MA') and is_non_music = 0
),
u as (select * from a where work_id is null or work_id = '0'),
sold as (select country_id, article_id, sum(units) as units from (select distinct * from week_facts where app_id = 12) group by 1, 2)
select u.country_id, u.article_id, count(distinct nullif(b.work_id, '0')) as candidates,
       case when count(distinct nullif(b.work_id, '0')) = 1 then min(nullif(b.work_id, '0')) end as proposed_work_id,
       coalesce(min(case when nullif(b.work_id, '0') is null then b.article_id end), u.article_id) as group_article_id,
       coalesce(max(sold.units), 0) as left_out_units
from u left join a b on b.country_id = u.country_id and b.main_format is not distinct from u.main_format and b.artist = u.artist and b.title = u.title
left join sold on sold.country_id = u.country_id and sold.article_id = u.article_id
group by u.country_id, u.article_id
