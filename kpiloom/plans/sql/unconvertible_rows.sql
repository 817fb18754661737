with distinct_submissions as (
-- Distinct rows over the nine template columns.
select distinct company_code, period_month, period_end_date, currency, revenue, arr,
       gross_churn_pct, headcount, source_extract_date
from kpi_submissions
)
select * from (
-- Non-GBP rows, null currency included, with no raw rate for their month text.
with d as (
    select *, nullif(upper(trim(currency, ' ')), '') as ccy from distinct_submissions
)
select company_code, period_month, ccy as currency, count(*)::bigint as rows
from d
where (ccy is null or ccy <> 'GBP')
  and not exists (
      select 1 from fx_rates r
      where r.month = d.period_month and upper(trim(r.from_ccy, ' ')) = d.ccy and r.rate is not null)
group by all
) as result
