"""Shared fragments for the reference SQL queries that define the jobs' expected output.

Each package has a ``sql`` module with one query per job whose result can be specified exactly, for
the default clock and rules. The queries use the DuckDB dialect and read the source tables by name.
They favor clarity over scalability, and the tests compare job output against them.
"""

from __future__ import annotations

from collections.abc import Iterable

from visitloom import rules

NOW = "timestamp '2024-02-29 12:00'"
LOOKBACK_START = "timestamp '2021-02-01'"
YEAR_AGO = "timestamp '2023-02-28 12:00'"
TWO_YEARS_AGO = "timestamp '2022-02-28 12:00'"


def listed(values: Iterable[str]) -> str:
    """Format strings as a SQL list literal."""
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


def bool_to_text_sql(condition: str) -> str:
    """Return SQL that casts a boolean to 'TRUE' or 'FALSE', preserving nulls."""
    return f"upper(({condition})::varchar)"


TIE_BREAKERS_SQL = """fin_class_name, appt_group, age, department_name, dept_specialty_name, center_name,
    visit_prov_id, visit_provider_name, visit_provider_type"""

AGE_YEARS = """if(regexp_full_match(trim(age, ' '), '[+-]?[0-9]*[.]?[0-9]+'),
    try_cast(age as double), null)"""

_PAYER_GROUP_MAP_ENTRIES = ", ".join(
    f"'{name}': '{group}'"
    for group, names in rules.PAYER_GROUPS.items()
    for name in names
)
KNOWN_PAYER_GROUP = f"map {{{_PAYER_GROUP_MAP_ENTRIES}}}[fin_class_name]"
PAYER_GROUP = f"ifnull({KNOWN_PAYER_GROUP}, 'Unknown')"
BY_TRAINEE = "ifnull(regexp_matches(visit_provider_type, 'Fellow|Resident'), false)"
IN_PRIMARY_CARE = f"dept_specialty_name in {listed(rules.PRIMARY_CARE)}"

SOURCE_RACE = f"if(race_2 is null, race_1, '{rules.MIXED_RACE}')"
GENDER = "coalesce(nullif(patient_sex, 'Unknown'), sex_name, 'Unknown')"
RACE = f"""coalesce(
    if(ethnic_group in {listed(rules.HISPANIC_GROUPS)}, '{rules.HISPANIC}', null),
    if(race in {listed(rules.RACE_PLACEHOLDERS)}, null, race),
    {SOURCE_RACE},
    '{rules.UNKNOWN_RACE}')"""
LANGUAGE = f"""coalesce(
    if(language in {listed(rules.LANGUAGE_PLACEHOLDERS)}, null, language),
    pt_language,
    'Unknown')"""


def apply_changes_sql(table: str, key: str, until: str = "timestamp 'infinity'") -> str:
    """Return a subquery that applies a table's change feed up to and including ``until``."""
    feed = f"(from {table}_change where changed_at <= {until})"
    return f"""(
    select * from {table} anti join {feed} using ({key})
    union all
    select * exclude (change_id, change_kind, changed_at) from (
        select distinct on ({key}) * from {feed}
        where {key} is not null order by changed_at desc, change_id desc
    ) where change_kind <> 'delete')"""


def patient_ctes_sql(appointments: str = "appointment", now: str = NOW) -> str:
    """Return a WITH clause defining the shared patient CTEs.

    ``seen`` and ``booked`` hold the completed and scheduled appointments in the lookback period.
    ``newest`` holds the latest visit per MRN, and ``standing`` the activity summary and churn flags.
    """
    return f"""
with recent as (
    select * from {appointments} where appt_date >= date_trunc('month', {now}) - interval 3 year
), seen as (
    select * from recent where appt_status = 'Completed'
), booked as (
    select * from recent where appt_status = 'Scheduled'
), newest as (
    select *,
        if(years is null, 6, len([1 for edge in [2, 18, 36, 51, 65] if years >= edge])) band,
        {listed([*rules.AGE_BANDS, rules.UNKNOWN_AGE])}[band + 1] age_bucket,
        band::varchar age_bucket_order
    from (select distinct on (mrn) *, {AGE_YEARS} as years from seen
          order by appt_date desc, csn desc, {TIE_BREAKERS_SQL})
), standing as (
    select *,
        first_booking is null and last_visit < {now} - interval 1 year as churned,
        first_booking is null and last_visit < {now} - interval 2 year as long_churned
    from (
        select mrn, count(csn) total_visits, min(appt_date) first_visit, max(appt_date) last_visit,
            list_contains(list(appt_group), 'New')
                and not list_contains(list(appt_group), 'Follow-Up') as is_new
        from seen group by mrn
    ) left join (
        select mrn, min(appt_date) first_booking, max(appt_date) last_booking
        from booked group by mrn
    ) using (mrn)
)"""


PATIENT_CTES = patient_ctes_sql()
PATIENT_CTES_AFTER_FEED = patient_ctes_sql(
    apply_changes_sql("appointment", "csn"), "timestamp '2024-03-31 12:00'"
)
