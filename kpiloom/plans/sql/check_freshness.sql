-- Empty submissions, or considered months with no extract within 12 days after month end.
with months as (
    select cast(m as date) as month
    from range(date '2024-09-01', date '2026-12-01', interval 1 month) t(m)
    where last_day(cast(m as date)) + 12 <= date '2026-09-10'
)
select 'no_rows' as issue, null::date as month
where (select count(*) from kpi_submissions) = 0
union all
select 'no_extract_by_day_12', m.month
from months m
where not exists (
    select 1 from kpi_submissions s
    where s.source_extract_date > last_day(m.month) and s.source_extract_date <= last_day(m.month) + 12)
