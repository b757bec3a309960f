-- The Swiss physical sales as each recipient's semicolon lines, ordered by
-- display code and EAN as a number; ';' in text becomes ' /'.
with c as (
{physical}
),
n as (
    select *, row_number() over (
        partition by recipient
        order by display_code asc nulls last, try_cast(ean as decimal(20,0)) asc nulls last, article_id) as line_no
    from c
)
select recipient, line_no,
       concat_ws(';',
           cast(period_key as varchar),
           coalesce(strftime(start_date, '%Y%m%d'), ''),
           coalesce(strftime(end_date, '%Y%m%d'), ''),
           coalesce(ean, ''),
           '"' || coalesce(regexp_replace(replace(artist, ';', ' /'), '[\t\r\n]', ' ', 'g'), '') || '"',
           '"' || coalesce(regexp_replace(replace(title, ';', ' /'), '[\t\r\n]', ' ', 'g'), '') || '"',
           coalesce(main_product_id, ''),
           '"' || coalesce(format_code, '') || '"',
           '"' || coalesce(regexp_replace(replace(format, ';', ' /'), '[\t\r\n]', ' ', 'g'), '') || '"',
           '"' || coalesce(genre_code, '') || '"',
           '"' || coalesce(regexp_replace(replace(genre, ';', ' /'), '[\t\r\n]', ' ', 'g'), '') || '"',
           cast(cast(round(units, 0) as decimal(38,0)) as varchar),
           '"' || coalesce(display_code, '') || '"',
           '"' || coalesce(regexp_replace(replace(distributor, ';', ' /'), '[\t\r\n]', ' ', 'g'), '') || '"',
           '"' || coalesce(regexp_replace(replace(label, ';', ' /'), '[\t\r\n]', ' ', 'g'), '') || '"',
           replace(cast(cast(round(revenue, 2) as decimal(38,2)) as varchar), '.', ',')) as line
from n
