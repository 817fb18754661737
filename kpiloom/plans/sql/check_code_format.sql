-- Raw codes, null included, that are not three ASCII capitals and five digits.
select company_code, upper(hex(company_code)) as code_hex, count(*)::bigint as rows
from kpi_submissions
where company_code is null or not regexp_full_match(company_code, '[A-Z]{3}[0-9]{5}')
group by company_code
