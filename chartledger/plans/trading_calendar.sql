-- German shop trading days of the loaded day span. Easter Sunday by the
-- anonymous Gregorian algorithm.
with keys as (
    select try_strptime(cast(period_key as varchar), '%Y%m%d')::date as d
    from loads where grain = 'T'
),
bounds as (select min(d) as lo, max(d) as hi from keys where d is not null),
days as (select cast(unnest(generate_series(lo, hi, interval 1 day)) as date) as d from bounds),
y0 as (select distinct year(d) as yr from days),
y1 as (
    select yr, yr % 19 as a, yr // 100 as b, yr % 100 as c from y0
),
y2 as (
    select *, b // 4 as d4, b % 4 as e, (b + 8) // 25 as f, c // 4 as i, c % 4 as k from y1
),
y3 as (select *, (b - f + 1) // 3 as g from y2),
y4 as (select *, (19 * a + b - d4 - g + 15) % 30 as h from y3),
y5 as (select *, (32 + 2 * e + 2 * i - h - k) % 7 as l from y4),
y6 as (select *, (a + 11 * h + 22 * l) // 451 as m from y5),
easter as (
    select yr, make_date(yr, (h + l - 7 * m + 114) // 31, (h + l - 7 * m + 114) % 31 + 1) as sunday from y6
),
marked as (
    select days.d as day,
           case
             when month(days.d) * 100 + day(days.d) in (101, 501, 1003, 1225, 1226)
               or datediff('day', e.sunday, days.d) in (-2, 1, 39, 50) then 'holiday'
             when dayofweek(days.d) = 0 then 'sunday'
           end as reason
    from days join easter e on e.yr = year(days.d)
)
select day, reason is null as open, reason from marked
