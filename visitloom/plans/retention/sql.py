"""Reference SQL for the retention reports."""

from visitloom.plans.sql import (
    IN_PRIMARY_CARE,
    NOW,
    PATIENT_CTES,
    PAYER_GROUP,
    TIE_BREAKERS_SQL,
    bool_to_text_sql,
)
from visitloom.sources.schemas import DIM_PATIENT_SCHEMA

CHURN_OUTREACH_LIST = f"""{PATIENT_CTES}, contact as (
    select distinct on (patient_mrn) * from dim_patient order by {", ".join(DIM_PATIENT_SCHEMA)}
)
select mrn, patient_name, patient_zip_code, center_name, visit_prov_id, last_visit, total_visits,
    (row_number() over (
        partition by center_name order by total_visits desc, last_visit desc, mrn))::int call_rank
from standing join newest using (mrn) left join contact on patient_mrn = mrn
where churned and not long_churned"""

CHURN_DUE_SOON = f"""{PATIENT_CTES}
select mrn, last_visit, last_booking,
    if(last_booking is null, 'visit_ages', 'booking_expires') reason, total_visits
from standing
where mrn is not null and not churned
    and last_visit >= '2021-05-01' and last_visit < '2023-05-31 12:00'
    and (last_booking is null or last_booking < '2021-05-01')"""

NEXT_UPCOMING_APPOINTMENT = f"""{PATIENT_CTES}, ahead as (
    select distinct on (mrn) * from booked where appt_date >= {NOW} order by appt_date, csn, {TIE_BREAKERS_SQL}
)
select mrn, last_visit, appt_date next_appt, csn, dept_specialty_name, visit_prov_id,
    (appt_date::date - date '2024-02-29')::int days_until,
    appt_date is null and last_visit < '2023-02-28 12:00' as churned
from standing left join ahead using (mrn) where mrn is not null"""

CHURN_BY_PAYER_AND_AGE = f"""{PATIENT_CTES}
select ifnull(payer, 'All') payer_group, ifnull(age_band, 'All') age_bucket, count(*) patients,
    count(*) filter (churned) churned_12, count(*) filter (long_churned) churned_24,
    churned_12 / patients churn_rate
from standing join (select mrn, {PAYER_GROUP} payer, age_bucket age_band from newest) using (mrn)
group by cube (payer, age_band) having patients > 0"""

PROVIDER_CHURN_SCORECARD = f"""{PATIENT_CTES}, owned as (
    select visit_prov_id, is_new, churned gone,
        avg(churned::int) over (partition by dept_specialty_name) usual
    from standing join newest using (mrn)
)
select visit_prov_id, count(*) patients, count(*) filter (is_new) new_patients,
    count(*) filter (gone) churned, sum(usual) expected_churned,
    churned / nullif(expected_churned, 0) churn_ratio
from owned group by 1"""

_ON_PANEL = "ifnull(bool_or(visit_prov_id in (select visit_prov_id from provider_panel)), false)"
CARE_COHORT_SUMMARY = f"""{PATIENT_CTES}, cohorts as (
    select mrn, {bool_to_text_sql(_ON_PANEL)} panel_cohort, count(*) filter ({IN_PRIMARY_CARE}) in_primary
    from seen where csn is not null group by mrn
)
select panel_cohort, {bool_to_text_sql("in_primary > 0")} primary_care_cohort, count(*) patients,
    sum(total_visits)::bigint visits, ifnull(sum(in_primary), 0)::bigint primary_care_visits,
    count(*) filter (standing.churned) churned, avg(standing.churned::int) churn_rate
from standing left join cohorts using (mrn) where mrn is not null group by 1, 2"""

RECENCY_DISTRIBUTION = f"""{PATIENT_CTES}
select date_diff('month', last_visit, {NOW})::int months_since, count(*) patients,
    count(first_booking) booked_patients,
    sum(count(*)) over (order by months_since) / sum(count(*)) over () cumulative_share
from standing where mrn is not null group by 1"""

_VISIT_MONTHS_CTE = """
with months_seen as (
    select distinct mrn, date_trunc('month', appt_date)::date as seen_in from appointment
    where mrn is not null and appt_status = 'Completed' and appt_date < '2024-02-01'
), joined as (
    select mrn, min(seen_in) cohort_month from months_seen group by mrn
)"""

COHORT_RETENTION = f"""{_VISIT_MONTHS_CTE}
select cohort_month, date_diff('month', cohort_month, seen_in)::int months_after, cohort_size,
    count(*) active_patients, count(*) / cohort_size retention
from months_seen join joined using (mrn)
join (select cohort_month, count(*) cohort_size from joined group by 1) using (cohort_month)
group by 1, 2, 3"""

ACTIVE_BASE_MONTHLY = f"""{_VISIT_MONTHS_CTE}, calendar as (
    select (date '2021-02-01' + to_months(n::int))::date month_start from range(36) months(n)
), status as (
    select month_start, mrn, bool_or(date_diff('month', seen_in, month_start) < 12) is_active,
        bool_or(seen_in < month_start) was_active
    from calendar join months_seen on date_diff('month', seen_in, month_start) between 0 and 12
    group by 1, 2
)
select month_start, count(*) filter (is_active) active_patients,
    count(*) filter (cohort_month = month_start) first_time,
    count(*) filter (is_active and not was_active and cohort_month < month_start) returned,
    count(*) filter (was_active and not is_active) lapsed
from calendar left join status using (month_start) left join joined using (mrn) group by 1"""

NEW_PATIENT_CONVERSION = f"""{PATIENT_CTES}, starts as (
    select mrn, dept_specialty_name, min(appt_date)::date started from seen
    where appt_group = 'New' and mrn is not null and dept_specialty_name is not null group by 1, 2
), waits as (
    select *, (
        select min(appt_date::date) from seen v
        where v.mrn = s.mrn and v.dept_specialty_name = s.dept_specialty_name
            and appt_group = 'Follow-Up' and appt_date::date - started between 1 and 90
    ) - started as waited
    from starts s where started < '2023-12-01'
)
select dept_specialty_name, date_trunc('month', started)::date start_month, count(*) new_patients,
    count(waited) converted, count(waited) / count(*) conversion_rate, avg(waited) mean_days
from waits group by 1, 2"""

RETURN_TIME_SURVIVAL = f"""{PATIENT_CTES}, cases as (
    select dept_specialty_name, len(dates) > 1 came_back,
        ifnull(dates[2], date '2024-02-29') - dates[1] as duration
    from (select dept_specialty_name, list_sort(list(distinct appt_date::date)) dates from seen
          where mrn is not null and dept_specialty_name is not null and appt_date < {NOW}
          group by mrn, dept_specialty_name)
), events as (
    select *, (select count(*) from cases c
               where c.dept_specialty_name = e.dept_specialty_name
                   and duration >= days_after) at_risk
    from (select dept_specialty_name, duration::int days_after, count(*) returned
          from cases where came_back group by 1, 2) e
)
select dept_specialty_name, days_after, at_risk, returned,
    product(1 - returned / at_risk) over (
        partition by dept_specialty_name order by days_after) share_not_returned
from events"""
