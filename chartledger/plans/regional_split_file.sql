-- The regional report of the newest ready day as Latin-1 tab lines with a trailing tab.
with c as (
{report}
),
d as (select max(period_key) as d from ({ready}))
select c.rank as line_no,
       concat_ws(chr(9), cast(d.d as varchar),
           coalesce(regexp_replace(c.ean, '[\t\r\n]', ' ', 'g'), ''),
           coalesce(regexp_replace(regexp_replace(c.title, '[\t\r\n]', ' ', 'g'), '[^\x{{00}}-\x{{FF}}]', '?', 'g'), ''),
           coalesce(regexp_replace(regexp_replace(c.artist, '[\t\r\n]', ' ', 'g'), '[^\x{{00}}-\x{{FF}}]', '?', 'g'), ''),
           coalesce(regexp_replace(regexp_replace(c.format, '[\t\r\n]', ' ', 'g'), '[^\x{{00}}-\x{{FF}}]', '?', 'g'), ''),
           coalesce(regexp_replace(regexp_replace(c.genre, '[\t\r\n]', ' ', 'g'), '[^\x{{00}}-\x{{FF}}]', '?', 'g'), ''),
           coalesce(cast(c.firm_code as varchar), ''),
           coalesce(regexp_replace(regexp_replace(c.distributor, '[\t\r\n]', ' ', 'g'), '[^\x{{00}}-\x{{FF}}]', '?', 'g'), ''),
           coalesce(regexp_replace(regexp_replace(c.label, '[\t\r\n]', ' ', 'g'), '[^\x{{00}}-\x{{FF}}]', '?', 'g'), ''),
           coalesce(regexp_replace(c.release_date, '[\t\r\n]', ' ', 'g'), ''),
           coalesce(regexp_replace(c.archive_no, '[\t\r\n]', ' ', 'g'), ''),
           coalesce(regexp_replace(regexp_replace(c.region_name, '[\t\r\n]', ' ', 'g'), '[^\x{{00}}-\x{{FF}}]', '?', 'g'), ''),
           cast(cast(round(c.phys_revenue, 2) as decimal(38,2)) as varchar),
           cast(cast(round(c.dl_revenue, 2) as decimal(38,2)) as varchar),
           cast(cast(round(c.phys_units, 0) as decimal(38,0)) as varchar),
           cast(cast(round(c.dl_units, 0) as decimal(38,0)) as varchar)) || chr(9) as line
from c, d
