-- Newest released German weekly edition per chart, "now" being the newest load.
with now_ as (select max(loaded_at) as t from loads),
ok as (
    select e.* from chart_editions e, now_
    where e.country = 'DE' and e.kind = 'CHART' and e.grain = 'W' and e.released_at <= now_.t
      and e.year <> 0 and e.year <= year(now_.t)
),
ranked as (
    select *, row_number() over (partition by chart_id order by year * 100 + week desc, edition_id desc) as rn from ok
)
select chart_id, edition_id, year, week, released_at from ranked where rn = 1
