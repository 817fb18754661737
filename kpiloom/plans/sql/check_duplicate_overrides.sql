-- Overrides giving one metric of one company-month more than once.
select company_id, metric, period_month, count(*)::bigint as rows,
       count(distinct corrected_value)::bigint as distinct_values
from kpi_overrides
group by company_id, metric, period_month
having count(*) > 1
