-- The singles chart with sales as semicolon lines in position order.
with c as (
{chart}
),
t as (
    select *,
           '"' || replace(regexp_replace(regexp_replace(coalesce(title, ''), '[^\x{{00}}-\x{{FF}}]', '?', 'g'), '[\r\n]', ' ', 'g'), '"', '""') || '"' as title_q,
           '"' || replace(regexp_replace(regexp_replace(coalesce(artist, ''), '[^\x{{00}}-\x{{FF}}]', '?', 'g'), '[\r\n]', ' ', 'g'), '"', '""') || '"' as artist_q,
           '"' || replace(regexp_replace(regexp_replace(coalesce(label, ''), '[^\x{{00}}-\x{{FF}}]', '?', 'g'), '[\r\n]', ' ', 'g'), '"', '""') || '"' as label_q,
           '"' || replace(regexp_replace(regexp_replace(coalesce(format, ''), '[^\x{{00}}-\x{{FF}}]', '?', 'g'), '[\r\n]', ' ', 'g'), '"', '""') || '"' as format_q,
           '"' || replace(regexp_replace(regexp_replace(coalesce(genre, ''), '[^\x{{00}}-\x{{FF}}]', '?', 'g'), '[\r\n]', ' ', 'g'), '"', '""') || '"' as genre_q
    from c
)
select row_number() over (order by position, code nulls last, title nulls last, artist nulls last) as line_no,
       cast(position as varchar) || ';'
       || coalesce(regexp_replace(ean, '[^\x{{00}}-\x{{FF}}]', '?', 'g'), '') || ';'
       || title_q || ';' || artist_q || ';'
       || cast(cast(round(phys_units, 0) as decimal(38,0)) as varchar) || ';'
       || cast(cast(round(phys_revenue, 2) as decimal(38,2)) as varchar) || ';'
       || cast(cast(round(dl_units, 0) as decimal(38,0)) as varchar) || ';'
       || cast(cast(round(dl_revenue, 2) as decimal(38,2)) as varchar) || ';'
       || label_q || ';' || artist_q || ';"{type}";' || format_q || ';' || genre_q || ';"Download";'
       || cast(cast(round(units, 0) as decimal(38,0)) as varchar) || ';'
       || cast(cast(round(revenue, 2) as decimal(38,2)) as varchar) as line
from t
