-- Format codes zero-padded to four characters; genre codes shortened.
select country_id, app_id, article_id,
       case when length(trim(format_code)) between 1 and 3 then lpad(trim(format_code), 4, '0')
            else trim(format_code) end as format_code_4,
       case when length(trim(genre_code)) = 5 then substr(trim(genre_code), 3, 3)
            else trim(genre_code) end as genre_code_short,
       case when length(trim(genre_code)) = 5 then substr(trim(genre_code), 3, 3)
            else '0' end as genre_code_or_zero
from articles
