"""Reference SQL for the data quality checks and audits."""

from visitloom.plans.profile.sql import mart_select_sql
from visitloom.plans.sql import NOW, PATIENT_CTES, YEAR_AGO, AGE_YEARS, listed
from visitloom.rules import STANDARD_RULES
from visitloom.sources.schemas import INTENDED_KEYS, PATIENT_KEYS, SCHEMAS

_PAYER_CLASSES = listed(STANDARD_RULES.payer_classes)
_SPECIALTIES = listed(STANDARD_RULES.specialties.values())
_ACCEPTED_VALUES = {
    "fin_class_name": _PAYER_CLASSES,
    "dept_specialty_name": _SPECIALTIES,
}

CHECK_NOT_NULL = " union all ".join(
    f"""select '{column}' column_name, mrn, csn, appt_status, appt_date, loaded_at
    from appointment where {column} is null"""
    for column in ("mrn", "csn", "appt_status", "appt_date")
)

CHECK_UNIQUE = " union all ".join(
    f"""select '{table}' table_name, {key}::varchar key_value, count(*) row_count,
        count(distinct whole_row) version_count
    from {table} whole_row where {key} is not null group by {key} having count(*) > 1"""
    for table, key in INTENDED_KEYS.items()
)

CHECK_ACCEPTED_VALUES = " union all ".join(
    f"""select '{column}' column_name, {column} found_value, count(*) row_count,
        count(distinct mrn) patients
    from appointment where {column} not in {accepted} group by {column}"""
    for column, accepted in _ACCEPTED_VALUES.items()
)

MODEL_TEST_GATE = f"""{PATIENT_CTES}, mart as ({mart_select_sql()}),
outcomes(test_name, failures) as (
    select 'totals_mrn_not_null', count(*) from standing where mrn is null
    union all select 'visits_csn_not_null', count(*) - count(csn) from seen
    union all select 'visits_csn_unique', count(csn)
        from (select csn from seen group by csn having count(*) > 1)
    union all select 'visits_payer_accepted', count(distinct fin_class_name)
        from seen where fin_class_name not in {_PAYER_CLASSES}
    union all select 'mart_mrn_unique', count(mrn)
        from (select mrn from mart group by mrn having count(*) > 1)
)
select *, failures = 0 passed, max(failures) over () = 0 promoted from outcomes"""

SOURCE_LOAD_AUDIT = " union all ".join(
    f"""select '{table}' table_name, '{column}' column_name, count(*) row_count,
        count(*) - count({column}) null_count,
        count(*) filter (trim({column}::varchar, ' ') = '') blank_count,
        count(distinct {column}) distinct_count
    from {table}""" for table in INTENDED_KEYS for column in SCHEMAS[table]
)

AGE_AUDIT = f"""
with aged as (
    select *, {AGE_YEARS} as years, if(years between 0 and 120, floor(years), null) good_age
    from appointment where mrn is not null
)
select mrn, count(age) - count(good_age) bad_ages,
    min(year(appt_date) - good_age)::int min_birth_year,
    max(year(appt_date) - good_age)::int max_birth_year
from aged group by mrn having bad_ages > 0 or max_birth_year - min_birth_year > 1"""

STALE_BOOKING_AUDIT = f"""{PATIENT_CTES}, marked as (
    select mrn, appt_date, appt_date < {NOW} as stale, csn in (
        select csn from appointment where appt_status in ('Completed', 'Canceled', 'No Show')
    ) as settled
    from booked where mrn is not null
)
select mrn, count(*) filter (stale) stale_bookings, count(*) filter (not stale) upcoming_bookings,
    min(appt_date) filter (stale) oldest_stale, count(*) filter (stale and settled) superseded,
    upcoming_bookings = 0 and ifnull(max(last_visit) < {YEAR_AGO}, false) hides_churn
from marked left join standing using (mrn) group by mrn having stale_bookings > 0"""

_LOOKUPS = [
    *((table, key, "appointment", "mrn") for table, key in PATIENT_KEYS.items()),
    ("population_zipcode_irs", "zip", "dim_patient", "patient_zip_code"),
]
LOOKUP_COVERAGE = " union all ".join(
    f"""select '{lookup}' lookup_name, count(*) source_rows, count(*) - count(k) null_key_rows,
        count(*) filter (orphan) orphan_rows, count(distinct k) filter (orphan) orphan_keys,
        count(distinct k) filter (orphan and nullif(ltrim(trim(k, ' '), '0'), '') in (
            select ltrim(trim({key}, ' '), '0') from {lookup})) repairable_keys,
        (select count(distinct l.{key}) from {lookup} l
         anti join {source_table} u on u.{source_key} = l.{key}) unused_keys
    from (select u.{source_key} k, k is not null and not exists (
              select 1 from {lookup} l where l.{key} = u.{source_key}) as orphan from {source_table} u)"""
    for lookup, key, source_table, source_key in _LOOKUPS
)

JOIN_FANOUT_AUDIT = f"""{PATIENT_CTES}, mart as ({mart_select_sql()})
select m.mrn,
    (select count(*) from patient p where p.mrn = m.mrn) patient_rows,
    (select count(*) from patient_language where pat_mrn_id = m.mrn) language_rows,
    (select count(*) from dim_patient where patient_mrn = m.mrn) dim_rows,
    (select count(*) from dim_patient left join population_zipcode_irs on zip = patient_zip_code
     where patient_mrn = m.mrn) address_rows,
    profile_rows
from (select mrn, count(*) profile_rows from mart group by mrn having count(*) > 1) m"""

DEMOGRAPHIC_SOURCE_AGREEMENT = " union all ".join(
    f"""select '{name}' as attribute, {preferred} preferred_value, {fallback} fallback_value,
        count(distinct coalesce(patient_mrn, {PATIENT_KEYS[table]})) patients,
        {preferred} = {fallback} agrees
    from dim_patient full join {table} on patient_mrn = {PATIENT_KEYS[table]}
    group by {preferred}, {fallback} having patients > 0"""
    for name, preferred, table, fallback in (
        ("sex", "patient_sex", "patient", "sex_name"),
        ("race", "race", "patient", "race_1"),
        ("language", "language", "patient_language", "pt_language"),
    )
)
