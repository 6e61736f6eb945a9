"""SQL implementations of the utilization reports."""

from visitloom.plans.sql import (
    BY_TRAINEE,
    IN_PRIMARY_CARE,
    KNOWN_PAYER_GROUP,
    NOW,
    PATIENT_CTES,
    PAYER_GROUP,
    TWO_YEARS_AGO,
    YEAR_AGO,
)

_COUNTED_VISIT_CTES = f"""{PATIENT_CTES}, counted as (select * from seen where csn is not null),
identified as (select * from counted where mrn is not null)"""

VISIT_VOLUME_ROLLUP = f"""{_COUNTED_VISIT_CTES}
select case grouping(center_name, dept_specialty_name, department_name)
        when 0 then 'department' when 1 then 'specialty' when 3 then 'center' else 'total'
    end level_name,
    center_name, dept_specialty_name, department_name,
    count(*) visits, count(distinct mrn) patients, count(distinct visit_prov_id) providers
from counted group by rollup (center_name, dept_specialty_name, department_name)
having visits > 0"""

SPECIALTY_MONTHLY_TREND = f"""{_COUNTED_VISIT_CTES}, dated as (
    select *, date_trunc('month', appt_date)::date month_start from counted
    where dept_specialty_name is not null and appt_date < '2024-02-01'
), grid as (
    select dept_specialty_name,
        (date '2021-02-01' + to_months(unnest(range(36))::int))::date month_start
    from (select distinct dept_specialty_name from dated)
)
select dept_specialty_name, month_start, count(csn) visits,
    count(csn) filter (appt_group = 'New') new_visits,
    if(month_start >= '2021-04-01', avg(count(csn)) over (months rows 2 preceding), null)
        as mean_3_months,
    (visits - lag(count(csn), 12) over months) / nullif(lag(count(csn), 12) over months, 0)
        as growth_12_months
from grid left join dated using (dept_specialty_name, month_start) group by 1, 2
window months as (partition by dept_specialty_name order by month_start)"""

PAYER_MIX_MONTHLY = f"""{_COUNTED_VISIT_CTES}, cells as (
    select center_name, date_trunc('month', appt_date)::date month_start, {PAYER_GROUP} payer_group,
        count(*) visits
    from counted group by all
)
select *, visits / sum(visits) over (partition by center_name, month_start) center_share,
    sum(visits) over (partition by payer_group, month_start)
        / sum(visits) over (partition by month_start) system_share
from cells"""

TRAINEE_VISIT_SHARE = f"""{_COUNTED_VISIT_CTES}
select dept_specialty_name, date_trunc('quarter', appt_date)::date quarter_start, count(*) visits,
    count(*) filter (trainee) trainee_visits, trainee_visits / visits trainee_share,
    count(distinct visit_prov_id) filter (trainee) trainees,
    count(distinct mrn) - count(distinct mrn) filter (not trainee) trainee_only_patients
from (select *, {BY_TRAINEE} trainee from counted) group by 1, 2"""

CARE_EPISODES = f"""{_COUNTED_VISIT_CTES}, gaps as (
    select *, appt_date::date - lag(appt_date::date) over (
        partition by mrn, dept_specialty_name order by appt_date) gap
    from identified
), numbered as (
    select *, count(*) filter (gap is null or gap > 60) over (
        partition by mrn, dept_specialty_name order by appt_date) episode
    from gaps
)
select mrn, dept_specialty_name, episode::int episode_no, min(appt_date) first_visit,
    max(appt_date) last_visit, count(*) visits, count(distinct visit_prov_id) providers
from numbered group by all"""

PAYER_SPELLS = f"""{_COUNTED_VISIT_CTES}, covered as (
    select mrn, appt_date, {KNOWN_PAYER_GROUP} payer_group from identified
    where payer_group is not null
), spells as (
    select mrn, payer_group, min(appt_date) first_visit, max(appt_date) last_visit, count(*) visits
    from (select *, dense_rank() over (partition by mrn order by appt_date, payer_group)
              - dense_rank() over (partition by mrn, payer_group order by appt_date) island
          from covered)
    group by mrn, payer_group, island
)
select mrn, (row_number() over in_order)::int spell_no, payer_group, first_visit, last_visit,
    visits, lag(payer_group) over in_order previous_group
from spells window in_order as (partition by mrn order by first_visit, payer_group)"""

SPECIALTY_TRANSITIONS = f"""{PATIENT_CTES}, moves as (
    select mrn, specialty from_specialty, lead(specialty) over in_order to_specialty,
        lead(appt_date::date) over in_order - appt_date::date gap
    from (select distinct mrn, appt_date, dept_specialty_name specialty from seen
          where mrn is not null and specialty is not null)
    window in_order as (partition by mrn order by appt_date, specialty)
)
select from_specialty, to_specialty, count(*) transitions, count(distinct mrn) patients,
    count(*) / sum(count(*)) over (partition by from_specialty) as share, median(gap) median_days
from moves where to_specialty is not null group by 1, 2"""

SPECIALTY_OVERLAP = f"""{_COUNTED_VISIT_CTES}, users as (
    select *, count(*) over (partition by specialty) patients
    from (select distinct mrn, dept_specialty_name specialty from identified
          where specialty is not null)
)
select a.specialty specialty_a, b.specialty specialty_b, a.patients patients_a,
    b.patients patients_b, count(*) shared_patients,
    count(*) * (select count(distinct mrn) from users) / (a.patients * b.patients) lift
from users a join users b on a.mrn = b.mrn and a.specialty < b.specialty group by 1, 2, 3, 4"""

MISSED_APPOINTMENT_RATES = f"""{PATIENT_CTES}
select dept_specialty_name, isodow(appt_date)::int day_of_week, hour(appt_date)::int hour_of_day,
    count(*) filter (appt_status = 'Completed') completed,
    count(*) filter (appt_status = 'No Show') no_shows,
    count(*) filter (appt_status = 'Canceled') canceled,
    no_shows / nullif(completed + no_shows, 0) no_show_rate, canceled / count(*) cancel_rate
from recent where appt_date < {NOW} and appt_status in ('Completed', 'No Show', 'Canceled')
group by 1, 2, 3"""

MISSED_VISIT_RECOVERY = f"""{PATIENT_CTES}, missed as (
    select distinct mrn, dept_specialty_name, appt_date, appt_status from recent
    where appt_status in ('No Show', 'Canceled') and appt_date < {NOW}
        and mrn is not null and dept_specialty_name is not null
)
select m.*, v.appt_date next_visit, (next_visit::date - m.appt_date::date)::int days_to_visit,
    ifnull(days_to_visit <= 30, false) recovered
from missed m asof left join (select * from seen where appt_date < {NOW}) v
    on m.mrn = v.mrn and m.dept_specialty_name = v.dept_specialty_name
    and m.appt_date < v.appt_date"""

HIGH_UTILIZERS = f"""{_COUNTED_VISIT_CTES}, last_year as (
    select * from identified where appt_date >= {YEAR_AGO}
), ranked as (
    select mrn, count(*) visits, rank() over (order by count(*) desc) visit_rank,
        count(distinct dept_specialty_name) specialties, count(distinct visit_prov_id) providers
    from last_year group by mrn qualify visit_rank <= ceil(count(*) over () / 100)
)
select *, (
        select dept_specialty_name from last_year v
        where v.mrn = ranked.mrn and dept_specialty_name is not null
        group by 1 order by count(*) desc, 1 limit 1
    ) main_specialty,
    visits / (select count(*) from last_year) visit_share
from ranked"""

PRIMARY_CARE_ATTRIBUTION = f"""{_COUNTED_VISIT_CTES}
select mrn, visit_prov_id, count(*) provider_visits, max(appt_date) last_seen,
    (sum(count(*)) over (partition by mrn))::bigint primary_care_visits,
    visit_prov_id in (select visit_prov_id from provider_panel) on_panel
from identified
where visit_prov_id is not null and appt_date >= {TWO_YEARS_AGO} and {IN_PRIMARY_CARE}
group by 1, 2
qualify row_number() over (
    partition by mrn order by provider_visits desc, last_seen desc, visit_prov_id) = 1"""

CONTINUITY_OF_CARE = f"""{_COUNTED_VISIT_CTES}
select mrn, sum(n)::bigint visits, count(*) providers, max(n) / visits usual_provider_share,
    (sum(n * n) - visits) / (visits * (visits - 1)) continuity_index
from (select mrn, count(*) n from identified where visit_prov_id is not null
      group by mrn, visit_prov_id)
group by mrn having visits >= 2"""
