"""Reference SQL for the identity resolution jobs."""

from visitloom.plans.maintenance.sql import ENCOUNTER_DEDUP
from visitloom.plans.profile.sql import profile_rows
from visitloom.plans.sql import GENDER, patient_ctes_sql
from visitloom.sources.schemas import INTENDED_KEYS, SCHEMAS


def _most_complete_rows_sql(table: str) -> str:
    columns = ", ".join(SCHEMAS[table])
    varchar_casts = ", ".join(f"{column}::varchar" for column in SCHEMAS[table])
    return f"""(select distinct on ({INTENDED_KEYS[table]}) * from main.{table}
    order by list_count([{varchar_casts}]) desc, {columns})"""


PATIENT_MASTER_RECORD = f"""
with mentions(mrn, spoken) as (
    select patient_mrn, language from dim_patient
    union all select pat_mrn_id, pt_language from patient_language
    union all select mrn, null from patient
), records as (
    select mrn, count(*) source_rows, string_agg(distinct spoken, '; ' order by spoken) filter (
        spoken not in ('', 'Unknown', 'Unknown.', 'Unspecified Language')) languages
    from mentions where mrn is not null group by mrn
)
select mrn, pat_id, patient_name, patient_zip_code, {GENDER} gender, languages, source_rows
from records left join {_most_complete_rows_sql("patient")} using (mrn)
left join {_most_complete_rows_sql("dim_patient")} on patient_mrn = mrn"""

PATIENT_PROFILE_DEDUPLICATED = f"""
with {", ".join(f"{name} as {_most_complete_rows_sql(name)}" for name in INTENDED_KEYS if name != "appointment")}
select * from ({patient_ctes_sql(f"({ENCOUNTER_DEDUP})")} {profile_rows()})"""

_QUASI_IDENTIFIERS = ["county", "race", "gender", "age_bucket"]
_MASKING_LEVELS = ", ".join(
    f"""level{level} as (
    select *, {level} masked_traits,
        count(*) over (partition by {", ".join([*_QUASI_IDENTIFIERS[level:], "true"])}) >= 11 released
    from left{level}
), left{level + 1} as (
    select * exclude (masked_traits, released) from level{level} where not released)"""
    for level in range(5)
)
PROFILE_MASKED_EXTRACT = f"""
with left0 as ({PATIENT_PROFILE_DEDUPLICATED}), {_MASKING_LEVELS}
select masked_traits,
    {", ".join(f"if(masked_traits > {n}, null, {name}) {name}" for n, name in enumerate(_QUASI_IDENTIFIERS))},
    most_recent_financial_class, new_patient, "12_month_churn", "24_month_churn", total_visits,
    pcp_population
from ({" union all ".join(f"from level{level}" for level in range(5))}) where released"""

MRN_MERGE_SURVIVORS = """
with recursive pointer as (
    select distinct on (old_mrn) old_mrn, new_mrn from mrn_merge
    where old_mrn <> new_mrn order by merged_at desc, merge_id desc
), resolved(old_mrn, surviving_mrn, hops) as (
    select old_mrn, new_mrn, 1 from pointer where new_mrn not in (select old_mrn from pointer)
    union all
    select p.old_mrn, surviving_mrn, hops + 1
    from pointer p join resolved r on p.new_mrn = r.old_mrn
)
select old_mrn, surviving_mrn, hops, hops is null unresolved
from pointer left join resolved using (old_mrn)"""

_PERSON_APPOINTMENTS = """(
    select appointment.* replace (ifnull(person_id, appointment.mrn) as mrn)
    from appointment left join person on person.mrn = appointment.mrn)"""
PERSON_LEVEL_TOTALS = f"""
with recursive link(a, b) as (
    select unnest([old_mrn, new_mrn]), unnest([new_mrn, old_mrn]) from mrn_merge
    where old_mrn is not null and new_mrn is not null
), reachable(a, b) as (
    select a, a from link union select r.a, l.b from reachable r join link l on l.a = r.b
), person as (
    select a mrn, min(b) person_id, count(*) numbers from reachable group by a
)
select mrn person_id, ifnull(numbers, 1) record_numbers, total_visits, last_visit,
    is_new new_patient, churned
from ({patient_ctes_sql(_PERSON_APPOINTMENTS)} from standing) left join person using (mrn)
where mrn is not null"""
