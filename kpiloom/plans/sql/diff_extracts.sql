-- Submission keys whose distinct value tuples changed since the load cut-off.
with tuples as (
    select company_code, period_month, source_extract_date,
           period_end_date, currency, revenue, arr, gross_churn_pct, headcount,
           max(case when loaded_at <= timestamp '2026-06-30 23:59:59.999999' then 1 else 0 end) as in_old
    from kpi_submissions
    group by all
),
k as (
    select company_code, period_month, source_extract_date,
           sum(in_old)::bigint as old_versions, count(*)::bigint as new_versions
    from tuples group by company_code, period_month, source_extract_date
)
select company_code, period_month, source_extract_date,
       case when old_versions = 0 then 'added' when new_versions = 0 then 'deleted' else 'edited' end as change,
       old_versions, new_versions
from k where old_versions <> new_versions
