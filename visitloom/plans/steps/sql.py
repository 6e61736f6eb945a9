"""Plain SQL equivalents of the individual profile steps."""

from visitloom.plans.profile.sql import (
    COMPLETED_VISITS,
    DEPARTMENT_COUNTS,
    LATEST_VISIT_DEMOGRAPHICS,
    SCHEDULED_VISITS,
    SPECIALTY_COLUMNS,
    SPECIALTY_COUNTS,
    VISIT_TOTALS,
)
from visitloom.plans.sql import (
    BY_TRAINEE,
    GENDER,
    IN_PRIMARY_CARE,
    LANGUAGE,
    LOOKBACK_START,
    NOW,
    PATIENT_CTES,
    PAYER_GROUP,
    RACE,
    SOURCE_RACE,
    TWO_YEARS_AGO,
    YEAR_AGO,
    AGE_YEARS,
    bool_to_text_sql,
)
from visitloom.sources.schemas import INTENDED_KEYS

_BASE_COLUMNS = "mrn, csn, appt_date"
_APPOINTMENT_SELECT = f"select {_BASE_COLUMNS}, appt_status from appointment"

# Outputs.

SOURCE_INVENTORY = " union all ".join(
    f"select '{table}' table_name, count(*) row_count, count({key}) keyed from {table}"
    for table, key in INTENDED_KEYS.items()
)
VISIT_TOTALS_VIEW = VISIT_TOTALS
VISIT_TOTALS_TABLE = VISIT_TOTALS
PROVIDER_VISIT_SHARES = f"""{PATIENT_CTES}
select mrn, visit_prov_id,
    count(csn) / nullif(sum(count(csn)) over (partition by mrn), 0) visit_share
from seen where mrn is not null group by 1, 2"""

# Appointments.

ENCOUNTER_COLUMNS = (
    "select * exclude (loaded_at) rename (csn as pat_enc_csn_id) from appointment"
)
COMPLETED_OR_SCHEDULED = f"{_APPOINTMENT_SELECT} where appt_status = 'Completed' or appt_status = 'Scheduled'"
APPOINTMENTS_IN_LOOKBACK = f"{_APPOINTMENT_SELECT} where appt_date >= {LOOKBACK_START}"
IDENTIFIED_APPOINTMENTS = f"{_APPOINTMENT_SELECT} where mrn is not null"
APPOINTMENTS_PREVENTING_CHURN = f"""{PATIENT_CTES}
select {_BASE_COLUMNS}, appt_status from seen where appt_date >= {YEAR_AGO}
union all select {_BASE_COLUMNS}, appt_status from booked where mrn is not null"""
PRIMARY_CARE_VISITS = f"""{PATIENT_CTES}
select {_BASE_COLUMNS}, dept_specialty_name from seen where {IN_PRIMARY_CARE}"""
TRAINEE_VISITS = f"""{PATIENT_CTES}
select {_BASE_COLUMNS}, visit_prov_id, visit_provider_type from seen where {BY_TRAINEE}"""
VISITS_OF_COUNTED_PATIENTS = f"""{PATIENT_CTES}
select {_BASE_COLUMNS} from seen join standing using (mrn) where total_visits > 0"""
VISITS_NEWEST_FIRST = (
    f"select mrn, pat_enc_csn_id csn, appt_date, rn from ({COMPLETED_VISITS})"
)
BOOKINGS_EARLIEST_FIRST = (
    f"select mrn, next_scheduled_appt appt_date, rn from ({SCHEDULED_VISITS})"
)
LATEST_VISIT_ROWS = f"""
select * exclude (rn) rename (pat_enc_csn_id as csn) from ({COMPLETED_VISITS}) where rn = 1"""
APPOINTMENTS_AGAINST_CLOCK = f"""
select {_BASE_COLUMNS}, {NOW} as as_of, appt_date < {NOW} as is_past from appointment"""
VISIT_MONTHS = f"""{PATIENT_CTES}
select {_BASE_COLUMNS}, date_trunc('month', appt_date)::timestamp month_start,
    month_start + interval 37 month as leaves_lookback_at
from seen"""
VISIT_AGES = (
    f"{PATIENT_CTES} select {_BASE_COLUMNS}, age, {AGE_YEARS} age_years from seen"
)

# Summaries.

COUNTED_VISITS = f"{PATIENT_CTES} select mrn, total_visits from standing"
PATIENTS_WITH_COUNTED_VISITS = f"{COUNTED_VISITS} where total_visits > 0"
VISIT_KIND_COUNTS = f"""{PATIENT_CTES}
select mrn, count(*) filter (appt_group = 'New') new_visits,
    count(*) filter (appt_group = 'Follow-Up') follow_up_visits,
    count(*) filter (appt_date >= {YEAR_AGO}) visits_in_12_months,
    count(*) filter (appt_date >= {TWO_YEARS_AGO}) visits_in_24_months
from seen group by mrn"""
VISITS_BY_PROVIDER = f"""{PATIENT_CTES}
select mrn, visit_prov_id, dept_specialty_name, count(csn) visit_count, min(appt_date) min_appt_date
from seen group by all"""
PROVIDER_SPECIALTY_COUNTS = f"""{PATIENT_CTES}
select visit_prov_id, {SPECIALTY_COUNTS} from seen group by 1"""
PRIMARY_CARE_PROVIDERS = f"""{PATIENT_CTES}
select visit_prov_id, count(csn) filter ({IN_PRIMARY_CARE}) > 0 gives_primary_care
from seen group by 1"""
EARLIEST_VISITS = f"{PATIENT_CTES} select mrn, first_visit min_appt_date from standing"
FIRST_BOOKINGS = (
    f"select mrn, next_scheduled_appt from ({SCHEDULED_VISITS}) where rn = 1"
)
BOOKED_FLAGS = f"""{PATIENT_CTES}
select mrn, {bool_to_text_sql(f"ifnull(last_booking >= {NOW}, false)")} booked_ahead from standing"""
CHURN_DATES = f"""{PATIENT_CTES}
select mrn, last_visit, last_visit + interval 1 year as idle_12_months_at,
    last_visit + interval 2 year as idle_24_months_at
from standing"""
MONTHS_SINCE_LAST_VISIT = f"""{PATIENT_CTES}
select mrn, last_visit, date_diff('month', last_visit, {NOW})::int months_since from standing"""
ENGAGEMENT_STAGES = f"""{PATIENT_CTES}
select mrn, if(long_churned, 'lost', if(churned, 'churned', if(is_new, 'new', 'established'))) stage
from standing"""

# Lookups.

LATEST_VISIT_WITH_PATIENT = f"""{PATIENT_CTES}
select {_BASE_COLUMNS}, sex_name, race_1, race_2 from newest left join patient using (mrn)"""
LATEST_VISIT_WITH_LANGUAGE = f"""{PATIENT_CTES}
select {_BASE_COLUMNS}, pt_language from newest left join patient_language on pat_mrn_id = mrn"""
SOURCE_LANGUAGES = f"""
select mrn, ifnull(pt_language, 'Unknown') pt_language from ({LATEST_VISIT_WITH_LANGUAGE})
where mrn is not null"""
TOTALS_WITH_IDENTITY = f"""
select * exclude (patient_mrn) from ({COUNTED_VISITS}) left join dim_patient on patient_mrn = mrn"""
TOTALS_WITH_GEOGRAPHY = f"""
select patient_zip_code, mrn, total_visits, zips.* exclude (zip)
from ({TOTALS_WITH_IDENTITY}) left join population_zipcode_irs zips on zip = patient_zip_code"""
TOTALS_WITH_SPECIALTY_COUNTS = f"""
select * from ({COUNTED_VISITS}) left join ({DEPARTMENT_COUNTS}) using (mrn)"""
TOTALS_WITH_DEMOGRAPHICS = f"""
select * from ({COUNTED_VISITS}) left join ({LATEST_VISIT_DEMOGRAPHICS}) using (mrn)"""
TOTALS_WITH_NEXT_BOOKING = f"""{PATIENT_CTES}
select mrn, total_visits, first_booking next_scheduled_appt from standing"""
UNBOOKED_FLAGS = (
    f"{PATIENT_CTES} select mrn, first_booking is null unbooked from standing"
)

# Columns.

NEW_PATIENT_FLAGS = f"select mrn, new_patient from ({VISIT_TOTALS})"
ONE_YEAR_CHURN = f'select mrn, "12_month_churn" from ({VISIT_TOTALS})'
TWO_YEAR_CHURN = f'select mrn, "24_month_churn" from ({VISIT_TOTALS})'
SPECIALTY_VISIT_COUNTS = f"select mrn, {SPECIALTY_COLUMNS} from ({DEPARTMENT_COUNTS})"
PROVIDER_PANEL_COHORT = f"select mrn, ucop_pcp_population from ({DEPARTMENT_COUNTS})"
PRIMARY_CARE_COHORT = f"select mrn, pcp_population from ({DEPARTMENT_COUNTS})"
LATEST_PAYER_GROUPS = f"""{PATIENT_CTES}
select mrn, fin_class_name, {PAYER_GROUP} most_recent_financial_class from newest"""
LATEST_TRAINEE_FLAGS = f"""{PATIENT_CTES}
select mrn, visit_provider_type, {bool_to_text_sql(BY_TRAINEE)} is_resident from newest"""
LATEST_AGE_BANDS = f"{PATIENT_CTES} select mrn, age, age_bucket from newest"
LATEST_AGE_BAND_POSITIONS = (
    f"{PATIENT_CTES} select mrn, age, age_bucket_order from newest"
)
SOURCE_RACES = f"select mrn, race_1, race_2, {SOURCE_RACE} race from patient"

_KNOWN_PATIENTS = (
    "(from standing where mrn is not null) left join dim_patient on patient_mrn = mrn"
)
GENDER_RESOLUTION = f"""{PATIENT_CTES}
select mrn, patient_sex, sex_name, {GENDER} resolved from {_KNOWN_PATIENTS} left join patient using (mrn)"""
RACE_RESOLUTION = f"""{PATIENT_CTES}
select mrn, ethnic_group, race, race_1, race_2, {RACE} resolved
from {_KNOWN_PATIENTS} left join patient using (mrn)"""
LANGUAGE_RESOLUTION = f"""{PATIENT_CTES}
select mrn, language, pt_language, {LANGUAGE} resolved
from {_KNOWN_PATIENTS} left join patient_language on pat_mrn_id = mrn"""
