-- Rows received outside 6 to 10 days after their month end.
select distinct company_code, period_month, source_extract_date,
       cast(source_extract_date - last_day(cast(period_month || '-01' as date)) as integer) as lag_days
from kpi_submissions
where source_extract_date - last_day(cast(period_month || '-01' as date)) not between 6 and 10
