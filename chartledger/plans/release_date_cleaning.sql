-- Raw release dates: parsed (sentinels give 1980-01-01), shown dd.MM.yyyy,
-- sliced without checking, and trimmed.
with parsed as (
    select *,
           case when release_date_raw in ('00000000', '0', '1') then date '1980-01-01'
                when regexp_full_match(release_date_raw, '[0-9]{8}')
                  then try_strptime(release_date_raw, '%Y%m%d')::date
           end as release_date
    from articles
)
select country_id, app_id, article_id, release_date,
       strftime(release_date, '%d.%m.%Y') as parsed_text,
       case when release_date_raw is null or release_date_raw = '' then 'unknown'
            else substr(release_date_raw, 7, 2) || '.' || substr(release_date_raw, 5, 2) || '.'
                 || substr(release_date_raw, 1, 4) end as sliced_text,
       trim(release_date_raw) as raw_trimmed
from parsed
