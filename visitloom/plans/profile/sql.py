"""The profile and its models in plain SQL."""

from visitloom.plans.sql import (
    BY_TRAINEE,
    GENDER,
    IN_PRIMARY_CARE,
    LANGUAGE,
    PATIENT_CTES,
    PAYER_GROUP,
    RACE,
    SOURCE_RACE,
    TIE_BREAKERS_SQL,
    bool_to_text_sql,
    patient_ctes_sql,
)
from visitloom.rules import STANDARD_RULES

SPECIALTY_COLUMNS = ", ".join(STANDARD_RULES.specialty_columns)
SPECIALTY_COUNTS = ", ".join(
    f"count(csn) filter (dept_specialty_name = '{name}') {column}"
    for column, name in STANDARD_RULES.specialty_columns.items()
)
CHURN_FLAGS = f'{bool_to_text_sql("churned")} "12_month_churn", {bool_to_text_sql("long_churned")} "24_month_churn"'
TOTALS = (
    f"select mrn, total_visits, is_new::int new_patient, {CHURN_FLAGS} from standing"
)

_ON_PANEL = "visit_prov_id in (select visit_prov_id from provider_panel)"
_CARE_MIX = f"""
select mrn, {SPECIALTY_COUNTS},
    {bool_to_text_sql(f"count(csn) filter ({_ON_PANEL}) > 0")} ucop_pcp_population,
    {bool_to_text_sql(f"count(csn) filter ({IN_PRIMARY_CARE}) > 0")} pcp_population,
    min(appt_date) min_appt_date
from seen where mrn is not null group by mrn having count(csn) > 0"""

_VISIT_DETAILS = f"""{PAYER_GROUP} most_recent_financial_class, appt_date most_recent_visit,
    center_name most_recent_visit_center, visit_prov_id most_revent_visit_prov_id,
    visit_provider_name most_recent_visit_provider_name,
    visit_provider_type most_recent_visit_provider_type, {bool_to_text_sql(BY_TRAINEE)} is_resident"""

_SOURCE_SYSTEM_JOINS = (
    "left join patient using (mrn) left join patient_language on pat_mrn_id = mrn"
)


def _profile_joins_sql(dimension: str) -> str:
    return f"""standing left join newest using (mrn) {_SOURCE_SYSTEM_JOINS}
    left join {dimension} on patient_mrn = mrn
    left join population_zipcode_irs on zip = patient_zip_code"""


def profile_rows(dimension: str = "dim_patient") -> str:
    """Return the profile's SELECT statement, to be appended to the shared patient CTEs."""
    return f"""
select mrn, pat_id, patient_name, age_bucket, age_bucket_order, {bool_to_text_sql("is_new")} new_patient,
    {_VISIT_DETAILS}, first_booking next_scheduled_appt, min_appt_date, {CHURN_FLAGS},
    {GENDER} gender, {RACE} race, {LANGUAGE} pt_language, total_visits, {SPECIALTY_COLUMNS},
    patient_zip_code, patient_city city, patient_state state,
    population_zipcode_irs.* exclude (zip), ucop_pcp_population, pcp_population
from {_profile_joins_sql(dimension)} left join ({_CARE_MIX}) using (mrn)
where mrn is not null"""


def mart_select_sql(dimension: str = "dim_patient") -> str:
    """Return the mart's SELECT statement, to be appended to the shared patient CTEs."""
    return f"""
select mrn, pat_id, age_bucket, age_bucket_order, total_visits,
    if(mrn is not null and total_visits > 0, first_visit, null) min_appt_date
from {_profile_joins_sql(dimension)}"""


COMPLETED_VISITS = f"""{PATIENT_CTES}
select * exclude (loaded_at) rename (csn as pat_enc_csn_id),
    (row_number() over (partition by mrn order by appt_date desc, csn desc, {TIE_BREAKERS_SQL}))::int rn
from seen"""

SCHEDULED_VISITS = f"""{PATIENT_CTES}
select mrn, unnest(times) next_scheduled_appt, generate_subscripts(times, 1)::int rn
from (select mrn, list(appt_date order by appt_date) times from booked group by mrn)"""

VISIT_TOTALS = f"{PATIENT_CTES} {TOTALS}"

_STATUS_NORMALIZED_APPOINTMENTS = """(select * replace (
    map {'completed': 'Completed', 'scheduled': 'Scheduled'}[lower(rtrim(appt_status, ' '))]
        as appt_status,
    map {'new': 'New', 'follow-up': 'Follow-Up'}[lower(rtrim(appt_group, ' '))] as appt_group
) from appointment)"""
VISIT_TOTALS_ANY_CASE = f"{patient_ctes_sql(_STATUS_NORMALIZED_APPOINTMENTS)} {TOTALS}"

PROVIDER_SPECIALTY_SUMMARY = f"""{PATIENT_CTES}
select mrn, visit_prov_id, dept_specialty_name, count(csn) visit_count, min(appt_date) min_appt_date
from seen where mrn is not null group by 1, 2, 3
qualify sum(count(csn)) over (partition by mrn) > 0"""

DEPARTMENT_COUNTS = f"{PATIENT_CTES} {_CARE_MIX}"

FIRST_VISIT = f"""{PATIENT_CTES}
select mrn, first_visit min_appt_date from standing where mrn is not null and total_visits > 0"""

LATEST_VISIT_DEMOGRAPHICS = f"""{PATIENT_CTES}
select mrn, fin_class_name, {_VISIT_DETAILS}, age_bucket, age_bucket_order,
    {SOURCE_RACE} race, sex_name gender, pt_language
from newest {_SOURCE_SYSTEM_JOINS}"""

DEMOGRAPHICS_COMPACT = f"""{PATIENT_CTES}
select mrn, fin_class_name, sex_name gender, pt_language from newest {_SOURCE_SYSTEM_JOINS}"""

RESOLVED_DEMOGRAPHICS = f"""{PATIENT_CTES}
select mrn, {GENDER} gender, {RACE} race, {LANGUAGE} pt_language
from standing {_SOURCE_SYSTEM_JOINS} left join dim_patient on patient_mrn = mrn
where mrn is not null"""

PATIENT_PROFILE = PATIENT_CTES + profile_rows()
PROFILE_VIEW = PATIENT_PROFILE

PATIENT_PROFILE_MART = PATIENT_CTES + mart_select_sql()
PROFILE_MART_BUILD = PATIENT_PROFILE_MART
