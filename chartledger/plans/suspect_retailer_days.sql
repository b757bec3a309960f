with facts as (
    select distinct * from day_facts
    where app_id = 12 and period_key between 10000101 and 99991231 and try_strptime(cast(period_key as varchar), '%Y%m%d') is not null
), sold as (
    select country_id, retailer_id, channel_id, cast(strptime(cast(period_key as varchar), '%Y%m%d') as date) as day, sum(coalesce(units, 0)) as units
    from facts group by all
), calendar as (
    select cast(unnest(generate_series((select min(day) from sold)::timestamp, (select max(day) from sold)::timestamp, interval 1 day)) as date) as day
), dense as (
    select s.*, c.day, coalesce(d.units, 0) as units
    from (select distinct country_id, retailer_id, channel_id from sold) s cross join calendar c
    left join sold d on d.country_id = s.country_id and d.retailer_id = s.retailer_id and d.channel_id = s.channel_id and d.day = c.day
), usual as (
    select country_id, retailer_id, channel_id, isodow(day) as weekday, median(units::double) as usual
    from dense group by all having count(*) filter (units > 0) >= 0.9 * count(*)
)
select cast(strftime(d.day, '%Y%m%d') as integer) as period_key, d.country_id, d.retailer_id, d.channel_id,
       case when d.units <= 0 then 'silent' else 'high' end as kind, cast(d.units as decimal(18,4)) as units, u.usual
from dense d join usual u on u.country_id = d.country_id and u.retailer_id = d.retailer_id and u.channel_id = d.channel_id and u.weekday = isodow(d.day)
where d.units <= 0 or d.units > 10 * u.usual
