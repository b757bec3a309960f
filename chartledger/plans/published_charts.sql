-- Latest released singles, albums and compilations charts with catalogue attributes.
with now_ as (select max(loaded_at) as t from loads),
ok as (
    select e.* from chart_editions e, now_
    where e.country = 'DE' and e.kind = 'CHART' and e.grain = 'W' and e.released_at <= now_.t
      and e.year <> 0 and e.year <= year(now_.t) and e.chart_id in (101, 102, 103)
),
best as (
    select * from (
        select *, row_number() over (partition by chart_id order by year * 100 + week desc, edition_id desc) as rn
        from ok) where rn = 1
),
entries as (
    select e.*, try_cast(trim(e.position) as integer) as pos,
           case when e.chart_id = 101 then substr(e.code, 1, length(e.code) - 1) else e.code end as key,
           case e.chart_id when 101 then 'SG' when 102 then 'LP' when 103 then 'CP' end as chart_type,
           case e.chart_id when 101 then 100 when 102 then 100 when 103 then 30 end as n
    from chart_entries e join best b on b.edition_id = e.edition_id
),
header_ids as (
    select archive_no, min(article_id) as article_id from articles
    where country_id = 1054 and app_id = 12 and is_work_header = 1 and run in ('DE', 'DWN') group by archive_no
),
headers as (
    select h.archive_no, a.* exclude (archive_no) from header_ids h
    join articles a on a.country_id = 1054 and a.app_id = 12 and a.article_id = h.article_id
)
select e.chart_type, e.pos as position, e.code, e.title, e.artist, h.ean, h.distributor, h.label, h.format, h.genre,
       case when h.release_date_raw is null or h.release_date_raw = '' then 'unknown'
            else substr(h.release_date_raw, 7, 2) || '.' || substr(h.release_date_raw, 5, 2) || '.'
                 || substr(h.release_date_raw, 1, 4) end as release_date
from entries e join headers h on h.archive_no = e.key
where e.pos is not null and e.pos <= e.n
