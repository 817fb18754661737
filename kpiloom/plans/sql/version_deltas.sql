with distinct_submissions as (
-- Distinct rows over the nine template columns.
select distinct company_code, period_month, period_end_date, currency, revenue, arr,
       gross_churn_pct, headcount, source_extract_date
from kpi_submissions
)
select * from (
-- Versions of resubmitted raw code-months with the revenue change from the previous version.
with d as (
    select *,
        count(*) over (partition by company_code, period_month) as n,
        lag(revenue) over (partition by company_code, period_month
            order by source_extract_date asc nulls last, revenue asc nulls last, arr asc nulls last,
                     gross_churn_pct asc nulls last, headcount asc nulls last,
                     currency asc nulls last, period_end_date asc nulls last) as prev_revenue
    from distinct_submissions
)
select company_code, period_month, source_extract_date, revenue, prev_revenue,
       revenue - prev_revenue as revenue_change,
       cast(revenue - prev_revenue as double) / nullif(cast(prev_revenue as double), 0) as revenue_change_pct
from d where n >= 2
) as result
