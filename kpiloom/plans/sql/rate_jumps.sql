-- Raw rate moves above 10 percent against the previous month present, before overrides.
with r as (
    select month, upper(trim(from_ccy, ' ')) as from_ccy, rate,
           lag(rate) over (partition by upper(trim(from_ccy, ' ')) order by month) as prev_rate
    from fx_rates
)
select month, from_ccy, rate, prev_rate, round(rate / nullif(prev_rate, 0) - 1, 3) as pct_change
from r
where abs(rate / nullif(prev_rate, 0) - 1) > 0.10 or prev_rate = 0
