"""Reference SQL for the maintenance jobs. An incremental refresh must match a full build."""

from visitloom.plans.profile.sql import TOTALS, mart_select_sql, profile_rows
from visitloom.plans.sql import (
    PATIENT_CTES,
    PATIENT_CTES_AFTER_FEED,
    apply_changes_sql,
    patient_ctes_sql,
)
from visitloom.sources.schemas import DIM_PATIENT_SCHEMA, ENCOUNTER_SCHEMA

_DIMENSION_AFTER_FEED = apply_changes_sql("dim_patient", "patient_mrn")
_DIMENSION = ", ".join(DIM_PATIENT_SCHEMA)

APPOINTMENT_MERGE = f"select * from {apply_changes_sql('appointment', 'csn')}"

MART_INCREMENTAL_REFRESH = PATIENT_CTES_AFTER_FEED + mart_select_sql(
    _DIMENSION_AFTER_FEED
)
PROFILE_INCREMENTAL_REFRESH = PATIENT_CTES_AFTER_FEED + profile_rows(
    _DIMENSION_AFTER_FEED
)
VISIT_TOTALS_INCREMENTAL_REFRESH = f"{PATIENT_CTES_AFTER_FEED} {TOTALS}"

VISIT_TOTALS_CHANGE_LOG = f"""
select mrn, if(o.mrn is null, 'added', if(n.mrn is null, 'removed', 'changed')) difference,
    o.total_visits old_visits, n.total_visits new_visits,
    o.churned old_churned, n.churned new_churned
from ({PATIENT_CTES} from standing) o full join ({PATIENT_CTES_AFTER_FEED} from standing) n using (mrn)
where mrn is not null
    and (old_visits is distinct from new_visits or old_churned is distinct from new_churned)"""

ENCOUNTER_DEDUP = f"""
select *, count(*) over (partition by csn) source_rows from appointment where csn is not null
qualify row_number() over (partition by csn order by loaded_at desc, {", ".join(ENCOUNTER_SCHEMA)}) = 1
union all
select *, count(*) from appointment where csn is null group by all"""

DIM_PATIENT_HISTORY = f"""
with states as (
    (select distinct on (patient_mrn) *, true present, null::timestamp valid_from
     from dim_patient order by {_DIMENSION})
    union all
    (select distinct on (patient_mrn, changed_at) {_DIMENSION}, change_kind <> 'delete', changed_at
     from dim_patient_change order by change_id desc)
), remaining as (
    select *, if(present, [{_DIMENSION}], null) as state from states where patient_mrn is not null
    qualify state is distinct from
        lag(state) over (partition by patient_mrn order by valid_from nulls first)
), closed as (
    select *,
        lead(valid_from) over (partition by patient_mrn order by valid_from nulls first) valid_to
    from remaining
)
select {_DIMENSION},
    (row_number() over (partition by patient_mrn order by valid_from nulls first))::int version_no,
    valid_from, valid_to, valid_to is null is_current
from closed where present"""

VISIT_FACT_BUILD = f"""
with history as ({DIM_PATIENT_HISTORY})
select mrn, csn, appt_date, center_name, dept_specialty_name, visit_prov_id,
    case when version_no is not null then 'valid'
         when mrn in (select patient_mrn from history) then 'outside'
         else 'unknown' end patient_match,
    version_no, pat_id, patient_sex, race, language, patient_zip_code, county
from ({APPOINTMENT_MERGE})
left join history on patient_mrn = mrn
    and ifnull(valid_from, '-infinity') <= appt_date and appt_date < ifnull(valid_to, 'infinity')
left join (
    select distinct on (zip) * from population_zipcode_irs
    order by irs_estimated_population desc, county
) on zip = patient_zip_code
where appt_status = 'Completed' and appt_date is not null"""

_RUNS = [
    (1, "full", "timestamp '2024-02-29 12:00'"),
    (2, "incremental", "timestamp '2024-03-01 12:00'"),
    (3, "full", "timestamp '2024-03-15 12:00'"),
    (4, "incremental", "timestamp '2024-03-31 12:00'"),
]
_MARTS = " union all ".join(
    f"""select {run_no} after_run, * from (
    {patient_ctes_sql(apply_changes_sql("appointment", "csn", as_of), as_of)}
    {mart_select_sql(apply_changes_sql("dim_patient", "patient_mrn", as_of))})"""
    for run_no, _, as_of in _RUNS
)
MART_RUN_HISTORY = f"""
select * exclude (after_run), sum(if(after_run = run_no, 1, -1))::bigint row_delta
from (values {", ".join(f"({run_no}, '{mode}', {as_of})" for run_no, mode, as_of in _RUNS)})
    runs(run_no, run_mode, as_of)
join ({_MARTS}) on after_run in (run_no, run_no - 1)
group by all having row_delta <> 0"""

APPOINTMENT_DAILY_APPEND = """
select date_trunc('month', appt_date)::date appt_month, count(*) - count(load_day) initial_rows,
    count(load_day) appended_rows, count(distinct load_day) increments, max(load_day) last_increment
from (select *, if(loaded_at >= '2024-02-23', loaded_at::date, null) load_day from appointment)
group by 1"""

MONTHLY_SNAPSHOT_BACKFILL = """
select taken::date snapshot_date, mrn, count(csn) total_visits, max(appt_date) last_visit,
    count(*) filter (appt_group = 'New') > 0
        and count(*) filter (appt_group = 'Follow-Up') = 0 as new_patient,
    last_visit < taken - interval 1 year as idle_12_months,
    last_visit < taken - interval 2 year as idle_24_months
from generate_series(timestamp '2023-03-01', timestamp '2024-02-01', interval 1 month) months(taken)
join appointment on appt_date >= taken - interval 3 year and appt_date < taken
where mrn is not null and appt_status = 'Completed'
group by taken, mrn"""

_TYPED_FIELDS = ", ".join(
    f"try_cast(if(verdict = 'loaded', nullif(f[{index}], ''), null)"
    f" as {data_type.removesuffix('_ntz')}) {name}"
    for index, (name, data_type) in enumerate(ENCOUNTER_SCHEMA.items(), start=1)
)
EXTRACT_INGEST = f"""
with assessed as (
    select *, string_split(raw_line, '|') f,
        case when ifnull(len(f), 0) <> 13 then 'bad_shape'
             when f[1] = 'mrn' then 'header'
             when not regexp_full_match(f[2], '[0-9]{{0,18}}') then 'bad_csn'
             when f[6] <> '' and (length(f[6]) <> 19
                  or try_cast(f[6] as timestamp)::varchar is distinct from f[6]) then 'bad_date'
             when line_id > min(line_id) over (partition by raw_line) then 'repeat'
             else 'loaded' end verdict
    from appointment_extract
)
select line_id, file_name, verdict, {_TYPED_FIELDS} from assessed"""
