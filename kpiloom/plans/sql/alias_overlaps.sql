-- Raw codes with two alias rows whose inclusive month ranges overlap (pairwise, as a check of the sweep).
with r as (
    select row_number() over () as id, raw_code, company_id,
           coalesce(valid_from, '0000-00') as f, coalesce(valid_to, '9999-99') as t
    from code_aliases
    where coalesce(valid_from, '0000-00') <= coalesce(valid_to, '9999-99')
),
pairs as (
    select a.raw_code, greatest(a.f, b.f) as start_month
    from r a join r b on a.raw_code = b.raw_code and a.id < b.id and a.f <= b.t and b.f <= a.t
),
months as (
    select r.raw_code, m.start_month, count(*) as in_force
    from (select distinct raw_code, start_month from pairs) m
    join r on r.raw_code = m.raw_code and r.f <= m.start_month and m.start_month <= r.t
    group by all
)
select c.raw_code, c.aliases, c.companies, p.first_overlap_month, p.max_in_force
from (select raw_code, count(*)::bigint as aliases, count(distinct company_id)::bigint as companies
      from r group by raw_code) c
join (select raw_code, min(start_month) as first_overlap_month, max(in_force)::bigint as max_in_force
      from months group by raw_code) p on p.raw_code = c.raw_code
