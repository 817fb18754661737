-- Row count, non-null count and MD5-based checksum per template column.
with t as (
    select
        company_code as c1, period_month as c2, strftime(period_end_date, '%Y-%m-%d') as c3, currency as c4,
        cast(revenue as varchar) as c5, cast(arr as varchar) as c6, cast(gross_churn_pct as varchar) as c7,
        cast(headcount as varchar) as c8, strftime(source_extract_date, '%Y-%m-%d') as c9
    from kpi_submissions
),
u as (
    select 'company_code' as column_name, c1 as v from t union all
    select 'period_month', c2 from t union all
    select 'period_end_date', c3 from t union all
    select 'currency', c4 from t union all
    select 'revenue', c5 from t union all
    select 'arr', c6 from t union all
    select 'gross_churn_pct', c7 from t union all
    select 'headcount', c8 from t union all
    select 'source_extract_date', c9 from t
)
select
    column_name,
    (select count(*) from kpi_submissions)::bigint as rows,
    count(v)::bigint as non_null,
    coalesce(sum(('0x' || substr(md5(v), 1, 16))::ubigint::hugeint), 0)::decimal(38, 0) as checksum
from u
group by column_name
