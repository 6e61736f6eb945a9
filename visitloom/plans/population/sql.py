"""The population reports in plain SQL."""

from visitloom.plans.sql import GENDER, LANGUAGE, NOW, PATIENT_CTES, RACE

_HOME_ZIP_CTES = f"""{PATIENT_CTES}, home as (
    select patient_mrn mrn, min(patient_zip_code) zip from dim_patient
    where patient_zip_code is not null group by 1
), residents as (
    select zip, count(*) patients, count(*) filter (churned) churned
    from standing join home using (mrn) group by zip
)"""

ZIP_MARKET_PENETRATION = f"""{_HOME_ZIP_CTES}, zips as (
    select distinct on (zip) zip, county, irs_estimated_population population
    from population_zipcode_irs where zip is not null order by population desc, county
)
select zip, county, population, ifnull(r.patients, 0) patients, ifnull(r.churned, 0) churned,
    if(population > 0, 1000 * ifnull(r.patients, 0) / population, null) patients_per_1000
from zips left join residents r using (zip)"""

COUNTY_PATIENT_SUMMARY = f"""{PATIENT_CTES}, placed as (
    select distinct standing.*, patient_state state, county
    from standing left join dim_patient on patient_mrn = mrn
    left join population_zipcode_irs on zip = patient_zip_code
    where mrn is not null
)
select state, county, count(*) patients, sum(total_visits)::bigint visits,
    count(*) filter (is_new) new_patients, count(*) filter (placed.churned) churned
from placed group by 1, 2"""

CENTER_SERVICE_AREA = f"""{_HOME_ZIP_CTES}, drawn as (
    select center_name, zip, count(distinct mrn) patients
    from seen join home using (mrn) where center_name is not null group by 1, 2
)
select center_name, zip, (row_number() over ranking)::int zip_rank, patients,
    sum(patients) over ranking / sum(patients) over center cumulative_share
from drawn
window center as (partition by center_name),
    ranking as (partition by center_name order by patients desc, zip)
qualify 4 * (sum(patients) over ranking - patients) < 3 * sum(patients) over center"""

CATCHMENT_BY_RADIUS = f"""{_HOME_ZIP_CTES}, sites as (
    select distinct on (zip) zip, radians(latitude) phi, radians(longitude) lam,
        ifnull(irs_estimated_population, 0) population, ifnull(patients, 0) patients
    from population_zipcode_irs left join residents using (zip)
    where zip is not null and abs(latitude) <= 90 and abs(longitude) <= 180
    order by irs_estimated_population desc, latitude, longitude
), near as (
    select a.zip, b.population, b.patients, 2 * 6371 * asin(least(1, sqrt(
        sin((b.phi - a.phi) / 2) ** 2
        + cos(a.phi) * cos(b.phi) * sin((b.lam - a.lam) / 2) ** 2))) km
    from sites a join sites b on b.phi between a.phi - 0.004 and a.phi + 0.004
)
select zip, count(*) zips_in_reach, sum(population)::bigint population_in_reach,
    sum(patients)::bigint patients_in_reach, sum(patients * km) / nullif(sum(patients), 0) mean_km
from near where km <= 25 group by zip"""

CHURN_EQUITY_REPORT = f"""{PATIENT_CTES}, members as (
    select distinct mrn, churned gone, {RACE} as race, {GENDER} gender
    from standing left join patient using (mrn) left join dim_patient on patient_mrn = mrn
    where mrn is not null
)
select race, gender, if(count(*) > 10, count(*), null) patients,
    if(count(*) > 10, count(*) filter (gone), null) churned, churned / patients churn_rate
from members group by 1, 2"""

INTERPRETER_DEMAND = f"""{PATIENT_CTES}, speakers as (
    select distinct mrn, {LANGUAGE} spoken
    from (select distinct mrn from booked)
    left join dim_patient on patient_mrn = mrn left join patient_language on pat_mrn_id = mrn
)
select center_name, date_trunc('week', appt_date)::date week_start, spoken pt_language,
    count(*) bookings, count(distinct mrn) patients
from booked join speakers using (mrn)
where appt_date >= {NOW} and spoken <> 'English' group by all"""
