-- Month and currency pairs seen in the raw rates with no non-null rate.
with r as (select month, upper(trim(from_ccy, ' ')) as from_ccy, rate from fx_rates),
seen as (select list(distinct from_ccy) as ccys from r),
per_month as (
    select month, list(distinct from_ccy) filter (where rate is not null) as present
    from r group by month
)
select month, unnest(list_filter((select ccys from seen), lambda x: not list_contains(coalesce(present, []), x))) as from_ccy
from per_month
