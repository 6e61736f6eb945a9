"""The profile and its models as Spark SQL statements, since catalog views must be defined in SQL.

Each statement mirrors the query plan of the DataFrame model of the same name, and tests check that
both return the same rows. No statement depends on the data at publish time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from visitloom.clock import Clock
from visitloom.functions.labels import DECIMAL_PATTERN
from visitloom.operators.rows import get_shuffle_partitions
from visitloom.operators.sequences import get_hot_key_threshold
from visitloom.rules import (
    CHURN_HORIZONS,
    COMPLETED,
    FOLLOW_UP,
    HISPANIC,
    MIXED_RACE,
    NEW,
    SCHEDULED,
    UNKNOWN,
    UNKNOWN_AGE,
    UNKNOWN_RACE,
    Rules,
)
from visitloom.sources import Warehouse
from visitloom.sources.schemas import ENCOUNTER_SCHEMA, INTENDED_KEYS, TIE_BREAKERS

_NEWEST_FIRST = ", ".join(
    f"{key} nulls last" for key in ("appt_date desc", "csn desc", *TIE_BREAKERS)
)
_LATEST_VISIT_COLUMNS = (
    "appt_date",
    "age",
    "fin_class_name",
    "center_name",
    "visit_prov_id",
    "visit_provider_name",
    "visit_provider_type",
)
_EPOCH_HOUR = "unix_date(date(appt_date)) * 24L + hour(appt_date)"
# At most N keys can each hold 1/N of the rows, which bounds the size of the hot key broadcast.
_HOT_KEY_SHARES = 100_000


def completed_visits(tables: Warehouse, clock: Clock, paired: bool = False) -> str:
    """Return SQL ranking visits newest first per patient. For ``paired``, see ``_hot_keys_sql``."""
    columns = ", ".join(ENCOUNTER_SCHEMA)
    visits = f"select {columns} from appointment where {_is_visit(clock)}"
    fine_key = "struct(timestamp_ntz '1970-01-01' - appt_date, csn is null, shiftright(~csn, 16))"
    hot_keys = _hot_keys_sql(tables, clock, "visits", paired)
    ctes = _row_number_ctes_sql(
        tables, visits, hot_keys, columns, _NEWEST_FIRST, f"-({_EPOCH_HOUR})", fine_key
    )
    return f"{ctes} select {columns.replace('csn', 'csn as pat_enc_csn_id')}, rn from numbered"


def scheduled_visits(tables: Warehouse, clock: Clock, paired: bool = False) -> str:
    """Return SQL ranking booking times earliest first per patient.

    For ``paired``, see ``_hot_keys_sql``.
    """
    columns = "mrn, appt_date"
    bookings = f"select {columns} from appointment where {_is_booking(clock)}"
    hot_keys = _hot_keys_sql(tables, clock, "bookings", paired)
    ctes = _row_number_ctes_sql(
        tables, bookings, hot_keys, columns, "appt_date", _EPOCH_HOUR, "appt_date"
    )
    return f"{ctes} select mrn, appt_date as next_scheduled_appt, rn from numbered"


def visit_totals(tables: Warehouse, clock: Clock) -> str:
    """Return SQL for the visit count, new-patient flag and churn flags of each MRN."""
    return f"""{_source_ctes_sql(tables, ["appointment"])}
select mrn, total_visits, int(is_new) as new_patient, {_churn_flags(clock)}
from ({_activity_sql(clock, "appointment")})"""


def patient_profile(
    tables: Warehouse, clock: Clock, rules: Rules, partial_reads: bool = False
) -> str:
    """Return SQL for the 44-column profile: one scan for all counts and one for the latest visit.

    With ``partial_reads``, queries that use no latest-visit columns skip the second scan.
    """
    flagged_appointments = """(
        select *, visit_prov_id in (select visit_prov_id from provider_panel) as on_panel
        from appointment where mrn is not null)"""
    specialties = {"primary_care_visits": rules.primary_care}
    specialties |= {column: [name] for column, name in rules.specialty_columns.items()}
    count_filters = {
        column: _is_in("dept_specialty_name", names)
        for column, names in specialties.items()
    }

    bands = [f"years >= double('{start}')" for start in rules.age_bands.values()]
    labels = dict(reversed([*zip(rules.age_bands, bands)]))
    positions = dict(
        reversed([(str(position), band) for position, band in enumerate(bands)])
    )
    invalid_age_case = (
        "when age is not null then raise_error('not a number: ' || age)"
        * rules.strict_ages
    )
    payers = {
        group: _is_in("fin_class_name", names)
        for group, names in rules.payer_groups.items()
    }
    trainee_conditions = [
        f"contains(visit_provider_type, {_quote_literal(term)})"
        for term in rules.trainee_terms
    ]
    source_race = f"nvl2(race_2, {_quote_literal(MIXED_RACE)}, race_1)"
    race = _coalesce_valid("race", rules.race_placeholders, source_race, UNKNOWN_RACE)

    return f"""{_source_ctes_sql(tables, [*INTENDED_KEYS, "provider_panel"])},
activity as ({_activity_sql(clock, flagged_appointments, count_filters | {"panel_visits": "on_panel"})}),
latest as (
    select *, case when age rlike {_quote_literal(DECIMAL_PATTERN)} then double(age) {invalid_age_case} end as years
    from ({_latest_visits_sql(clock, grouped=partial_reads)})
)
select mrn, pat_id, patient_name,
    {_case_when(labels, UNKNOWN_AGE)} as age_bucket,
    {_case_when(positions, str(len(bands)))} as age_bucket_order,
    {_flag("is_new")} as new_patient,
    {_case_when(payers, UNKNOWN)} as most_recent_financial_class,
    appt_date as most_recent_visit,
    center_name as most_recent_visit_center,
    visit_prov_id as most_revent_visit_prov_id,
    visit_provider_name as most_recent_visit_provider_name,
    visit_provider_type as most_recent_visit_provider_type,
    {_flag(" or ".join(trainee_conditions) or "false")} as is_resident,
    first_booking as next_scheduled_appt,
    {_if_has_counted_visits("first_visit", "min_appt_date")},
    {_churn_flags(clock)},
    {_coalesce_valid("patient_sex", rules.sex_placeholders, "sex_name", UNKNOWN)} as gender,
    if({_is_in("ethnic_group", rules.hispanic_groups)}, {_quote_literal(HISPANIC)}, {race}) as race,
    {_coalesce_valid("language", rules.language_placeholders, "pt_language", UNKNOWN)} as pt_language,
    {", ".join(["total_visits", *(_if_has_counted_visits(f"`{c}`", c) for c in rules.specialty_columns)])},
    patient_zip_code, patient_city as city, patient_state as state,
    county, latitude, longitude, irs_estimated_population,
    {_if_has_counted_visits(_flag("panel_visits > 0"), "ucop_pcp_population")},
    {_if_has_counted_visits(_flag("primary_care_visits > 0"), "pcp_population")}
from activity
left join latest using (mrn)
left join patient using (mrn)
left join patient_language on mrn = pat_mrn_id
left join dim_patient on mrn = patient_mrn
left join population_zipcode_irs on patient_zip_code = zip"""


def _source_ctes_sql(tables: Warehouse, names: Sequence[str]) -> str:
    tables.open_all(names)
    return "with " + ",\n".join(
        f"{name} as ({tables.statement(name)})" for name in names
    )


def _activity_sql(
    clock: Clock, relation: str, count_filters: Mapping[str, str] | None = None
) -> str:
    """Return SQL for one row per MRN with visits, totaling its counted visits for each filter."""
    is_completed = f"appt_status = '{COMPLETED}'"
    counts = ", ".join(
        f"count_if({is_completed} and csn is not null and {condition}) as `{name}`"
        for name, condition in {"total_visits": "true", **(count_filters or {})}.items()
    )
    return f"""
    select mrn, {counts},
        count_if({is_completed} and appt_group = '{NEW}') > 0
            and count_if({is_completed} and appt_group = '{FOLLOW_UP}') = 0 as is_new,
        min(if({is_completed}, appt_date, null)) as first_visit,
        max(if({is_completed}, appt_date, null)) as last_visit,
        min(if({_is_booking(clock)} and mrn is not null, appt_date, null)) as first_booking
    from {relation}
    where appt_status in ('{COMPLETED}', '{SCHEDULED}') and appt_date >= {_lookback_start(clock)}
    group by mrn having last_visit is not null"""


def _latest_visits_sql(clock: Clock, grouped: bool) -> str:
    """Return SQL for the latest visit row of each non-null MRN.

    Spark eliminates an unused left join only if it knows the join key is unique, which it can
    infer from GROUP BY but not from ``row_number``. The rows are already partitioned and sorted by
    patient, so ``grouped`` adds one pass but no shuffle or sort.
    """
    latest = f"""(
        select *, row_number() over (partition by mrn order by {_NEWEST_FIRST}) as recency
        from appointment where {_is_visit(clock)} and mrn is not null
    ) where recency = 1"""
    if not grouped:
        return f"select * from {latest}"
    columns = ", ".join(
        f"any_value({column}) as {column}" for column in _LATEST_VISIT_COLUMNS
    )
    return f"select mrn, {columns} from {latest} group by mrn"


def _hot_keys_sql(tables: Warehouse, clock: Clock, row_type: str, paired: bool) -> str:
    """Return SQL for the hot keys: MRNs with too many ``visits`` or ``bookings`` for one task.

    With ``paired``, both views count both row types in an identical subquery, so a query that
    reads both views scans and counts only once.
    """
    all_filters = {"visits": _is_visit(clock), "bookings": _is_booking(clock)}
    filters = all_filters if paired else {row_type: all_filters[row_type]}
    counts = ", ".join(
        f"count_if({condition}) as {name}" for name, condition in filters.items()
    )
    row_count = " + ".join(filters)
    threshold = get_hot_key_threshold(tables.spark)
    return f"""
    select crowded_mrn from (
        select mrn as crowded_mrn, {counts} from appointment where {" or ".join(filters.values())}
        group by mrn having {row_count} >= {threshold}
        order by {row_count} desc, crowded_mrn limit {_HOT_KEY_SHARES}
    ) where {row_type} >= {threshold}"""


def _row_number_ctes_sql(
    tables: Warehouse,
    staged: str,
    hot_keys: str,
    columns: str,
    order_by: str,
    coarse_key: str,
    fine_key: str,
) -> str:
    """Return a WITH clause whose last CTE, ``numbered``, adds ``rn`` as ``with_row_number`` does.

    Hot keys are detected at query time. Their duplicate rows are collapsed into counts, numbered
    within ``fine_key`` buckets nested in ``coarse_key`` buckets, and expanded again. Both bucket
    keys must be non-decreasing in ``order_by`` order.
    """
    chunk_size = get_hot_key_threshold(tables.spark)
    num_partitions = get_shuffle_partitions(tables["appointment"])
    return f"""{_source_ctes_sql(tables, ["appointment"])},
staged as ({staged}),
crowded as ({hot_keys}),
folded as (
    select /*+ broadcast(crowded) */ {columns}, count(*) as copies,
        struct(mrn, {coarse_key} as coarse, {fine_key} as fine) as slice
    from staged semi join crowded on mrn <=> crowded_mrn group by {columns}
),
slices as (
    select slice, sum(copies) as size,
        sum(sum(copies)) over (partition by slice.mrn, slice.coarse order by slice.fine) as reach
    from folded group by slice
),
blocks as (
    select mrn, coarse, sum(sum(size)) over (partition by mrn order by coarse) - sum(size) as before
    from (select slice.mrn, slice.coarse, size from slices) group by mrn, coarse
),
placed as (
    select folded.*, before + sum(copies) over (partition by slice order by {order_by}) as last
    from folded join (
        select slice, before + reach - size as before
        from slices join blocks on slice.mrn <=> mrn and slice.coarse = coarse
    ) using (slice)
),
runs as (select *, explode(sequence(last - copies + 1, last, {chunk_size})) as start from placed),
numbered as (
    select /*+ broadcast(crowded) */ {columns},
        row_number() over (partition by mrn order by {order_by}) as rn
    from staged anti join crowded on mrn <=> crowded_mrn
    union all
    select {columns}, explode(sequence(int(start), int(least(start + {chunk_size - 1}, last))))
    from (select /*+ repartition({num_partitions}, start) */ * from runs)
)"""


def _lookback_start(clock: Clock) -> str:
    first_day = f"add_months(trunc({clock.now_sql}, 'month'), {-clock.lookback_months})"
    return f"cast({first_day} as timestamp_ntz)"


def _is_visit(clock: Clock) -> str:
    return f"appt_status = '{COMPLETED}' and appt_date >= {_lookback_start(clock)}"


def _is_booking(clock: Clock) -> str:
    start = clock.now_sql if clock.future_bookings_only else _lookback_start(clock)
    return f"appt_status = '{SCHEDULED}' and appt_date >= {start}"


def _churn_flags(clock: Clock) -> str:
    churn_template = (
        "first_booking is null and last_visit < timestampadd(month, -{}, {})"
    )
    return ", ".join(
        f"{_flag(churn_template.format(months, clock.now_sql))} as `{months}_month_churn`"
        for months in CHURN_HORIZONS
    )


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _is_in(column: str, values: Sequence[str]) -> str:
    return (
        f"{column} in ({', '.join(map(_quote_literal, values))})" if values else "false"
    )


def _flag(condition: str) -> str:
    return f"if({condition}, 'TRUE', 'FALSE')"


def _if_has_counted_visits(value: str, alias: str) -> str:
    return f"if(total_visits > 0, {value}, null) as `{alias}`"


def _case_when(conditions: Mapping[str, str], default: str) -> str:
    cases = " ".join(
        f"when {condition} then {_quote_literal(label)}"
        for label, condition in conditions.items()
    )
    return (
        f"case {cases} else {_quote_literal(default)} end"
        if cases
        else _quote_literal(default)
    )


def _coalesce_valid(
    primary: str, placeholders: Sequence[str], fallback: str, default: str
) -> str:
    valid_primary = f"if({_is_in(primary, placeholders)}, null, {primary})"
    return f"coalesce({valid_primary}, {fallback}, {_quote_literal(default)})"
