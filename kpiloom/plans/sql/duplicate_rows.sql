-- Groups of identical template rows and their copies.
select company_code, period_month, period_end_date, currency, revenue, arr, gross_churn_pct,
       headcount, source_extract_date, count(*)::bigint as n_copies
from kpi_submissions
group by all
having count(*) > 1
