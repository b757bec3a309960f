-- The newest day's cross-channel singles report as tab lines after a header.
with c as (
{report}
),
d as (select max(period_key) as d from loads where grain = 'T' and country_id = 1054 and app_id = 12)
select 0 as line_no, '{header}' as line
union all
select c.rank as line_no,
       concat_ws(chr(9), cast(d.d as varchar),
           coalesce(regexp_replace(c.ean, '[\t\r\n]', ' ', 'g'), ''),
           coalesce(regexp_replace(c.artist, '[\t\r\n]', ' ', 'g'), ''),
           coalesce(regexp_replace(c.title, '[\t\r\n]', ' ', 'g'), ''),
           coalesce(regexp_replace(c.distributor, '[\t\r\n]', ' ', 'g'), ''),
           coalesce(cast(c.firm_code as varchar), ''),
           coalesce(regexp_replace(c.label, '[\t\r\n]', ' ', 'g'), ''),
           coalesce(regexp_replace(c.distributor_short, '[\t\r\n]', ' ', 'g'), ''),
           coalesce(regexp_replace(c.genre, '[\t\r\n]', ' ', 'g'), ''),
           coalesce(c.release_date, ''),
           cast(cast(round(c.day_units_physical, 0) as decimal(38,0)) as varchar),
           cast(cast(round(c.sr_units_physical, 0) as decimal(38,0)) as varchar),
           cast(cast(round(c.day_units_download, 0) as decimal(38,0)) as varchar),
           cast(cast(round(c.sr_units_download, 0) as decimal(38,0)) as varchar),
           cast(cast(round(c.day_units_streams, 0) as decimal(38,0)) as varchar),
           cast(cast(round(c.sr_units_streams, 0) as decimal(38,0)) as varchar),
           cast(cast(round(c.day_units_premium, 0) as decimal(38,0)) as varchar),
           cast(cast(round(c.sr_units_premium, 0) as decimal(38,0)) as varchar),
           cast(cast(round(c.day_units_free, 0) as decimal(38,0)) as varchar),
           cast(cast(round(c.sr_units_free, 0) as decimal(38,0)) as varchar)) as line
from c, d
