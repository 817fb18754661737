-- Codes whose median churn is below 0.1.
select company_code, min(gross_churn_pct) as min_churn, quantile_cont(gross_churn_pct, 0.5) as median_churn,
       max(gross_churn_pct) as max_churn, count(*)::bigint as n
from kpi_submissions
where gross_churn_pct is not null
group by company_code
having quantile_cont(gross_churn_pct, 0.5) < 0.1
