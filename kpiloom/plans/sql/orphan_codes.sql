-- Raw codes found in no raw master code, with rows and distinct months.
select company_code, count(*)::bigint as rows, count(distinct period_month)::bigint as months
from kpi_submissions s
where company_code is not null
  and not exists (select 1 from portfolio_companies c where c.company_code = s.company_code)
group by company_code
