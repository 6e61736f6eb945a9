"""Reference SQL for each streaming job's expected output once all rows have arrived."""

from visitloom.plans.profile.sql import CHURN_FLAGS
from visitloom.plans.sql import (
    BY_TRAINEE,
    NOW,
    PATIENT_CTES,
    apply_changes_sql,
    bool_to_text_sql,
    patient_ctes_sql,
)

STREAM_VISIT_TOTALS = f"""{PATIENT_CTES}
select mrn, total_visits, last_visit, first_booking next_scheduled_appt, is_new::int new_patient,
    {CHURN_FLAGS}
from standing where mrn is not null"""

STREAM_LATEST_VISIT = f"""{PATIENT_CTES}
select mrn, pat_id, patient_zip_code, appt_date most_recent_visit, csn, center_name, visit_prov_id,
    fin_class_name, {bool_to_text_sql(BY_TRAINEE)} is_resident
from newest left join dim_patient on patient_mrn = mrn where mrn is not null"""

STREAM_DAILY_CENTER_VOLUME = """
select center_name, appt_date::date appt_day,
    count(distinct csn) filter (appt_status = 'Completed') completed,
    count(distinct csn) filter (appt_status = 'No Show') no_shows,
    count(distinct csn) filter (appt_status = 'Canceled') canceled
from appointment where appt_date is not null
group by 1, 2 having completed + no_shows + canceled > 0"""

STREAM_LOAD_QUALITY = """
select loaded_at::date load_day, count(*) row_count, count(*) - count(mrn) null_mrn,
    count(*) - count(csn) null_csn, count(*) - count(appt_date) null_date,
    count(*) filter (loaded_at::date - appt_date::date > 7) late_rows,
    max(loaded_at::date - appt_date::date)::int max_delay_days
from appointment group by 1"""

STREAM_DIM_PATIENT_UPSERT = (
    f"select * from {apply_changes_sql('dim_patient', 'patient_mrn')}"
)

STREAM_OPEN_BOOKINGS = f"""
select center_name, dept_specialty_name, count(*) bookings, count(distinct mrn) patients,
    min(appt_date) first_booking
from {apply_changes_sql("appointment", "csn")}
where appt_status = 'Scheduled' and appt_date >= '2024-03-31 12:00' group by 1, 2"""

STREAM_LAPSE_ALERTS = f"""
select mrn, appt_date last_visit, appt_date + interval 1 year as lapsed_at,
    lead(appt_date) over (partition by mrn order by appt_date) returned_at
from (select distinct mrn, appt_date from appointment
      where mrn is not null and appt_status = 'Completed' and appt_date < {NOW})
qualify lapsed_at < {NOW} and (returned_at is null or returned_at > lapsed_at)"""

STREAM_CANCEL_REBOOK = """
with usable as (
    select distinct * from appointment_change
    where mrn is not null and csn is not null and dept_specialty_name is not null
)
select distinct on (c.change_id) c.change_id, c.mrn, c.csn, c.dept_specialty_name,
    c.changed_at canceled_at, b.csn rebooked_csn, b.changed_at rebooked_at
from (select * from usable where change_kind = 'update' and appt_status = 'Canceled') c
left join (select * from usable where change_kind = 'insert' and appt_status = 'Scheduled') b
    on b.mrn = c.mrn and b.dept_specialty_name = c.dept_specialty_name and b.csn <> c.csn
    and b.changed_at between c.changed_at and c.changed_at + interval 168 hour
order by b.changed_at, b.change_id"""

_TICKS = [f"(timestamp '2024-02-29 12:00' + interval {day} day)" for day in range(32)]
_DAILY_FLAGS = " union all ".join(
    f"""({patient_ctes_sql(apply_changes_sql("appointment", "csn", tick), tick)}
    select mrn, {tick} as_of, churned, long_churned, last_visit from standing)"""
    for tick in _TICKS
)
STREAM_CHURN_MOVING_CLOCK = f"""
with daily as materialized ({_DAILY_FLAGS}),
yesterday as (
    select mrn, as_of + interval 1 day as as_of, churned was, long_churned was_long from daily
)
select mrn, as_of,
    case when was is null then 'entered' when churned is null then 'left'
         when churned > was or long_churned > was_long then 'lapsed' else 'recovered' end alert,
    {CHURN_FLAGS}, last_visit
from daily full join yesterday using (mrn, as_of)
where mrn is not null and as_of <= {_TICKS[-1]}
    and (churned is distinct from was or long_churned is distinct from was_long)"""
