-- Supplied end dates that are not the month's last day.
select distinct company_code, period_month, period_end_date, source_extract_date,
       last_day(cast(period_month || '-01' as date)) as true_end_date,
       cast(period_end_date - last_day(cast(period_month || '-01' as date)) as integer) as days_off
from kpi_submissions
where period_end_date is not null and period_end_date <> last_day(cast(period_month || '-01' as date))
