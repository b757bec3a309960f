-- The top-5000 physical and download products as Latin-1 tab lines.
with c as (
    select 'phys' as variant, * from ({physical})
    union all
    select 'dwn' as variant, * from ({download})
)
select variant, rank as line_no,
       concat_ws(chr(9),
           regexp_replace(regexp_replace(coalesce(nullif(title, ''), 'N/A'), '[\t\r\n]', ' ', 'g'), '[^\x{{00}}-\x{{FF}}]', '?', 'g'),
           regexp_replace(regexp_replace(coalesce(nullif(artist, ''), 'N/A'), '[\t\r\n]', ' ', 'g'), '[^\x{{00}}-\x{{FF}}]', '?', 'g'),
           coalesce(regexp_replace(ean, '[\t\r\n]', ' ', 'g'), ''),
           regexp_replace(coalesce(nullif(isrc, ''), '9999999999999'), '[\t\r\n]', ' ', 'g'),
           coalesce(regexp_replace(regexp_replace(genre, '[\t\r\n]', ' ', 'g'), '[^\x{{00}}-\x{{FF}}]', '?', 'g'), ''),
           coalesce(regexp_replace(genre_code, '[\t\r\n]', ' ', 'g'), ''),
           coalesce(regexp_replace(regexp_replace(format, '[\t\r\n]', ' ', 'g'), '[^\x{{00}}-\x{{FF}}]', '?', 'g'), ''),
           coalesce(regexp_replace(format_code, '[\t\r\n]', ' ', 'g'), ''),
           coalesce(regexp_replace(regexp_replace(label, '[\t\r\n]', ' ', 'g'), '[^\x{{00}}-\x{{FF}}]', '?', 'g'), ''),
           coalesce(regexp_replace(regexp_replace(distributor, '[\t\r\n]', ' ', 'g'), '[^\x{{00}}-\x{{FF}}]', '?', 'g'), ''),
           coalesce(regexp_replace(archive_no, '[\t\r\n]', ' ', 'g'), ''),
           coalesce(regexp_replace(release_date, '[\t\r\n]', ' ', 'g'), ''),
           cast(cast(round(units, 0) as decimal(38,0)) as varchar),
           cast(cast(round(coalesce(lifetime_units, 0), 0) as decimal(38,0)) as varchar)) as line
from c
