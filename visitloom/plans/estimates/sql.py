"""SQL equivalents of the estimate jobs that produce exact results."""

from visitloom.plans.sql import PATIENT_CTES

APPROX_VISIT_GAP_QUANTILES = f"""{PATIENT_CTES}, gaps as (
    select dept_specialty_name,
        seen_on - lag(seen_on) over (partition by mrn, dept_specialty_name order by seen_on) gap
    from (select distinct mrn, dept_specialty_name, appt_date::date seen_on from seen
          where mrn is not null and dept_specialty_name is not null)
), sorted as (
    select dept_specialty_name, list(gap order by gap) in_order,
        unnest([25, 50, 90, 99]) percent_point
    from gaps where gap is not null group by 1
)
select dept_specialty_name, percent_point, len(in_order) gaps,
    in_order[(len(in_order) * percent_point + 99) // 100]::int gap_days
from sorted"""

APPROX_HEAVY_RECORD_NUMBERS = """
select mrn, count(*) estimated_rows, (select count(mrn) from appointment) total_rows
from appointment where mrn is not null group by mrn
having count(*) * 10000 > (select count(mrn) from appointment)"""
