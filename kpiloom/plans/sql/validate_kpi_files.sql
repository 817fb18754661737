-- Load outcome of every delivered file: encoding, header, row shape, duplicate, else loaded.
with f as (
    select file_name, received_at, content, sha256(content) as file_checksum,
           case when starts_with(hex(content), 'EFBBBF') then unhex(substr(hex(content), 7)) else content end as body
    from extract_files
),
t as (
    select *, try(decode(body)) as text from f
),
l as (
    select *, case when text is not null
                   then string_split_regex(regexp_replace(text, '\r?\n$', ''), '\r?\n') end as lines
    from t
),
v as (
    select *,
        case
            when text is null then 'rejected_encoding'
            when lines[1] <> 'company_code,period_month,period_end_date,currency,revenue,arr,gross_churn_pct,headcount,source_extract_date'
                then 'rejected_header'
            when not coalesce(list_bool_and(list_transform(lines[2:], lambda x: regexp_matches(x,
                '\A(?:"(?:[^"]|"")*"|[^,"][^,]*|)(?:,(?:"(?:[^"]|"")*"|[^,"][^,]*|)){8}\z'))), true)
                then 'rejected_row_shape'
            else 'accepted'
        end as verdict
    from l
),
r as (
    select *, row_number() over (partition by file_checksum, verdict = 'accepted'
                                 order by received_at, file_name) as copy_rank
    from v
)
select
    file_name, received_at,
    case when verdict <> 'accepted' then verdict when copy_rank = 1 then 'loaded' else 'duplicate' end as outcome,
    (case when verdict = 'accepted' and copy_rank = 1 then len(lines) - 1 else 0 end)::bigint as data_rows,
    file_checksum
from r
