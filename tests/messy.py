"""Generate a small warehouse of edge-case data that still conforms to the source schemas.

All patients, names and malformed values are synthetic. Values are sampled from short lists, so
ties, duplicate keys and timestamps exactly on a cutoff are common. The data is skewed: one medical
record number (MRN) accounts for a third of the appointments.
"""

import random
from datetime import timedelta

from tests.support import at, change
from visitloom import rules
from visitloom.sources.schemas import ENCOUNTER_SCHEMA

SHARED_MRN = "9999999999"
MRNS = [f"{n:010}" for n in range(1, 121)] + [
    "",
    " ",
    "7",
    " 0000000008",
    "0",
    "é",
    "😀",
    "￮",
]
PROVIDERS = [str(n) for n in range(95, 115)] + [""]
PROVIDER_TYPES = ["Physician", "Chief Resident", "Fellow", "resident"]
SPECIALTIES = [
    *rules.PRIMARY_CARE,
    "CARDIOLOGY",
    "INFUSION",
    "DERMATOLOGY",
    "Cardiology",
    "",
]
CENTERS = ["North Clinic", "north clinic", "Süd/Ost = 50%", "", "x" * 400]
ZIPS = [f"{n:05}" for n in range(1, 13)]
LANGUAGES = [
    "English",
    "Spanish",
    "ENGLISH",
    "中文",
    "Unknown",
    "",
    *rules.LANGUAGE_PLACEHOLDERS,
]
RACES = ["White", "Asian", "", *rules.RACE_PLACEHOLDERS]
SEXES = ["Female", "Male", "Unknown", ""]
NAMES = [
    "Doe, Jo",
    "DOE,JO",
    "Doe, Joe",
    "Deo, Jo",
    "Dôe, Jo",
    "Roe, Anna",
    "Rowe, Ana",
]
NAMES += ["A", "", " "]
AGES = ["1.99", "2", "17.9999999", "18", "36", "50.5", "51", "65"]
AGES += [" 42 ", "-1", "+.5", "120", "999"]
INVALID_AGES = ["", "NaN", "inf", "3d", "5.", "1e1", "42\n", "\t42", "٤٢"]
CUTOFFS = [
    "2021-02-01 00:00",
    "2021-03-01 00:00",
    "2021-05-01 00:00",
    "2022-02-28 12:00",
    "2022-03-31 12:00",
    "2023-02-28 12:00",
    "2023-03-12 02:30",
    "2023-03-31 12:00",
    "2023-05-31 12:00",
    "2023-09-01 00:00",
    "2023-12-01 00:00",
    "2024-01-29 00:00",
    "2024-02-01 00:00",
    "2024-02-29 12:00",
    "2024-03-31 12:00",
]
OUTLIER_TIMESTAMPS = [
    "1900-01-01 00:00",
    "2020-02-29 09:00",
    "2021-02-28 09:00",
    "2099-12-31 00:00",
]


class _RandomDataGenerator(random.Random):
    def maybe(self, values, null_probability=0.08):
        return None if self.random() < null_probability else self.choice(values)

    def time(self):
        if self.random() < 0.35:
            jitter = timedelta(microseconds=self.choice([-1, 0, 0, 1]))
            return at(self.choice(CUTOFFS + OUTLIER_TIMESTAMPS)) + jitter
        days = self.randrange(56) * 30 + self.choice([0, 0, 1])
        return at("2020-01-01") + timedelta(days=days, hours=self.choice([8, 8, 23]))

    def number(self):
        return SHARED_MRN if self.random() < 1 / 3 else self.maybe(MRNS)

    def appointment(self):
        statuses = ["Completed"] * 9 + ["Scheduled", "Canceled", "No Show"] * 2
        load_times = [
            "2021-06-01",
            "2024-02-22 23:59:59.999999",
            "2024-02-23",
            "2024-02-27 08:00",
        ]
        return {
            "mrn": self.number(),
            "csn": self.maybe([*range(-3, 500), 2**63 - 1, -(2**63)], 0.15),
            "fin_class_name": self.maybe(
                [*rules.STANDARD_RULES.payer_classes, "Charity", ""]
            ),
            "appt_group": self.maybe(
                ["New", "New", "Follow-Up", "NEW ", "follow-up", "Procedure"]
            ),
            "appt_status": self.maybe(
                [*statuses, "COMPLETED ", " Completed", "scheduled"], 0.03
            ),
            "appt_date": self.maybe([self.time()], 0.03),
            "age": self.maybe(AGES + INVALID_AGES),
            "department_name": self.maybe(["A", "a", "B " * 900]),
            "dept_specialty_name": self.maybe(SPECIALTIES),
            "center_name": self.maybe(CENTERS),
            "visit_prov_id": self.maybe(PROVIDERS),
            "visit_provider_name": self.maybe(NAMES),
            "visit_provider_type": self.maybe(PROVIDER_TYPES),
            "loaded_at": self.maybe(load_times),
        }

    def person(self):
        return {
            "patient_mrn": self.maybe([*MRNS, SHARED_MRN]),
            "pat_id": self.maybe(["Z1", "Z2"]),
            "patient_name": self.maybe(NAMES),
            "patient_sex": self.maybe(SEXES),
            "ethnic_group": self.maybe(
                [*rules.HISPANIC_GROUPS, *["Not Hispanic or Latino"] * 4]
            ),
            "race": self.maybe(RACES),
            "language": self.maybe(LANGUAGES),
            "patient_zip_code": self.maybe(
                [*ZIPS, "1", " 00002", "00003-1234", "00000", ""]
            ),
            "patient_city": self.maybe(["Alton", "Belton"]),
            "patient_state": self.maybe(["QA", "QE"]),
        }

    def zip_code(self):
        coordinates = [
            (34.0, -117.0),
            (34.2, -117.0),
            (34.1, -117.2),
            (0.0, 0.0),
            (-0.0, 0.0),
        ]
        coordinates += [
            (89.95, 10.0),
            (89.95, -170.0),
            (5.0, 179.95),
            (5.0, -180.0),
            (95.0, 0.0),
        ]
        latitude, longitude = self.choice(
            [*coordinates, (None, 3.0), (float("nan"), 3.0)]
        )
        return {
            "zip": self.maybe(ZIPS),
            "county": self.maybe(["Alpha", "Beta"], 0.2),
            "latitude": latitude,
            "longitude": longitude,
            "irs_estimated_population": self.maybe([0, 1000, 1000, 2500], 0.2),
        }

    def feed(self, rows, key):
        changes = []
        for change_id, row in enumerate(rows):
            operation = self.choice(
                ["insert", "insert", "update", "update", "delete", "DELETE"]
            )
            hours = self.randrange(6) * 84 + self.choice([0, 0, 1])
            changed_at = at("2024-03-03 01:30") + timedelta(hours=hours)
            payload = (
                {key: row[key]}
                if operation == "delete" and self.random() < 0.7
                else row
            )
            changes.append(change(change_id, operation, changed_at, payload))
        return self.with_repeats(changes)

    def extract_line(self):
        row = self.appointment() | {"appt_date": self.time().replace(microsecond=0)}
        if self.random() < 0.3:
            invalid_dates = [
                "2024-02-30 10:00:00",
                "2024-01-05 24:00:00",
                "2024-1-5 10:00:00",
            ]
            invalid_dates += [
                "2024-01-05T10:00:00",
                "2024-01-05 10:00:00\n",
                "2024-01-05",
                None,
            ]
            row["appt_date"] = self.choice(invalid_dates)
        if self.random() < 0.2:
            row["csn"] = self.choice(["007", "1.0", " 1", "1\n", "١٢", "9" * 18])
        line = "|".join(
            "" if row[name] is None else str(row[name]) for name in ENCOUNTER_SCHEMA
        )
        return self.choice(
            [line] * 12 + [line + "|", line[:20], '"' + line, "|" * 12, "", None]
        )

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def generate_messy_tables(seed=0):
    """Return a mapping from each source table name to its generated rows, as dicts."""
    rng = _RandomDataGenerator(seed)
    appointments = [rng.appointment() for _ in range(600)]
    duplicate_fields = {
        "mrn": SHARED_MRN,
        "appt_status": "Completed",
        "appt_date": "2023-05-05 10:00",
    }
    appointments += [rng.appointment() | duplicate_fields] * 40
    rebookings = [
        rng.appointment()
        | {
            "mrn": rng.choice([SHARED_MRN, SHARED_MRN, "0000000001", "0000000002"]),
            "csn": rng.choice([1, 1, 2, 3]),
            "appt_status": rng.choice(["Scheduled", "Canceled"]),
            "dept_specialty_name": rng.choice(SPECIALTIES[:2]),
        }
        for _ in range(120)
    ]
    future_booking = {"appt_status": "Scheduled", "appt_date": "2024-06-03 09:00"}
    appointments += [rng.appointment() | future_booking for _ in range(25)]
    appointment_changes = [
        rng.appointment() | rng.choice([{}, {}, future_booking]) for _ in range(120)
    ]
    patients = [rng.person() for _ in range(140)]
    address_update = {"patient_city": "Celton"}
    patient_changes = [
        patient | rng.choice([{}, {}, address_update]) for patient in patients[:12] * 3
    ]
    patient_changes += [rng.person() | {"patient_mrn": rng.number()} for _ in range(60)]
    lines = rng.with_repeats(
        [rng.extract_line() for _ in range(150)] + ["|".join(ENCOUNTER_SCHEMA)] * 2
    )
    merge_chain = rng.sample(MRNS[:60], 30)
    merges = [
        *zip(merge_chain, merge_chain[1:]),
        ("a", "b"),
        ("b", "c"),
        ("c", "a"),
        ("d", "a"),
        ("e", "e"),
    ]
    merges += [(rng.maybe(MRNS[60:]), rng.number()) for _ in range(25)]
    return {
        "appointment": rng.with_repeats(appointments),
        "patient": rng.with_repeats(
            [
                {
                    "mrn": rng.maybe(MRNS),
                    "sex_name": rng.maybe(SEXES),
                    "race_1": rng.maybe(RACES),
                    "race_2": rng.maybe(RACES, 0.7),
                }
                for _ in range(120)
            ]
        ),
        "patient_language": rng.with_repeats(
            [
                {"pat_mrn_id": rng.maybe(MRNS), "pt_language": rng.maybe(LANGUAGES)}
                for _ in range(120)
            ]
        ),
        "dim_patient": rng.with_repeats(patients),
        "population_zipcode_irs": rng.with_repeats([rng.zip_code() for _ in range(24)]),
        "provider_panel": [{"visit_prov_id": provider} for provider in PROVIDERS[:4]],
        "appointment_change": rng.feed(appointment_changes + rebookings, "csn"),
        "dim_patient_change": rng.feed(patient_changes, "patient_mrn"),
        "appointment_extract": [
            {"line_id": n, "file_name": f"office{n % 3}.txt", "raw_line": line}
            for n, line in enumerate(lines)
        ],
        "mrn_merge": [
            {
                "merge_id": n,
                "old_mrn": old,
                "new_mrn": new,
                "merged_at": rng.choice(CUTOFFS[:3]),
            }
            for n, (old, new) in enumerate(rng.with_repeats(merges))
        ],
    }
