"""Generate random test tables that oversample edge cases.

All data is synthetic, including the deliberately malformed dates, numbers and codes.
Each beneficiary's events cluster around study window boundaries.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from random import Random

from tests.builders import claim, day, fill, summary

BOUNDARY_DAY_OFFSETS = [
    0,
    1,
    2,
    29,
    30,
    31,
    32,
    59,
    60,
    61,
    89,
    90,
    91,
    180,
    181,
    360,
    361,
    364,
    365,
    366,
    367,
]
DEPRESSION_CODES = ["311", "29620", "29633", "3004"]
OTHER_CODES = (
    "4019 486 V700 29640 41001 4280 40403 4373 5715 5722 25000 25040 1629 1970 042 V434 2900 496 09"
).split() + [" 311", "296.20", "v434", " ", "", None, 'née "x", \\ 日本\nend', "😀4"]
BAD_DATES = [
    None,
    "",
    " ",
    "20090230",
    "2009-06-15",
    "2009061",
    "２００９０６１５",
    "20090615\n",
]
AMOUNTS = [
    "10",
    "20.5",
    "0",
    "-0",
    "-30",
    " 7.25 ",
    "1e2",
    "+.5",
    "1,250",
    "NaN",
    "1d",
    "",
    None,
]
DAYS_SUPPLY_VALUES = ["30"] * 8 + [
    "1",
    "90",
    "365",
    "6.5",
    "1e1",
    "0",
    "366",
    "-1",
    "3e10",
    "x",
    None,
]
COVERAGE_MONTHS = ["12 12 12 0"] * 40 + [
    "12 12 0 0",
    "0 12 12 0",
    "12 0 12 0",
    "12 12 12 3",
    "12 12 12 -",
    "12 12 12 -1",
    "13 12 - 0",
    "11.5 12 12.4 0",
    "x 12 -1 0",
]
PRODUCTS = [
    {"ndc": f"00{n}", "ingredient": f"drug_{n // 2}", "drug_class": drug_class}
    for n, drug_class in enumerate(
        ["antidepressant"] * 4 + ["cardiac"] * 6 + ["gastric"] * 4
    )
]
RANGES = [
    ("mood", "311", "311"),
    ("mood", "2962", "2963"),
    ("mood", "296", "296"),
    ("heart", "4", "4"),
    ("failure", "4280", "4289"),
    ("failure", "4280", "4281"),
    ("failure", "40403", "40403"),
    ("infarct", "410", "412"),
    ("short", "008", "12"),
    ("wide", "95", "5000"),
    ("broken", "500", "490"),
    ("broken", "V40", "V49"),
    ("broken", "1.0", "1.9"),
    ("graft", "V434", "V434"),
    ("unweighted", "486", "486"),
]
WEIGHTS = [
    ("heart", 1, "failure"),
    ("failure", 2, "infarct"),
    ("infarct", 4, None),
    ("mood", -1, None),
    ("graft", 0, "graft"),
    ("wide", 3, "absent"),
    ("broken", 9, None),
]
STUDIES = [
    ("mood", 2009, 65, 365, 365, True),
    ("mood", 2010, 18, 0, 30, False),
    ("heart", 2009, 75, 90, 180, False),
    ("failure", 2008, 65, 30, 90, True),
    ("heart", 2010, 0, 800, 0, True),
    ("none", 2009, 65, 365, 365, True),
    ("mood", 2015, 65, 365, 365, True),
]


def generate_messy_tables(seed: int, n_people: int = 120) -> dict[str, list[dict]]:
    """Generate rows keyed by table name, to pass as keyword arguments to ``write_folder``."""
    generator = _MessyDataGenerator(seed)
    max_claims_by_table = {
        "inpatient_claims": 3,
        "outpatient_claims": 9,
        "carrier_claims": 3,
    }
    tables = {name: [] for name in ("summaries", *max_claims_by_table, "drug_events")}
    for person in [f"P{n:03}" for n in range(n_people)] + [None, "", "p001", " P002"]:
        index_day = generator.choice([-165, -164, 0, 17, 100, 199])
        if person not in ("p001", " P002"):
            tables["summaries"] += generator.summaries(person, index_day)
        index_claim = generator.claim(
            person, index_day, generator.choice([*DEPRESSION_CODES, "4019"])
        )
        tables["outpatient_claims"].append(index_claim)
        for name, max_claims in max_claims_by_table.items():
            for _ in range(generator.randint(0, max_claims)):
                tables[name].append(generator.claim(person, generator.near(index_day)))
        tables["drug_events"] += [
            generator.fill(person, index_day) for _ in range(generator.randint(0, 14))
        ]
    for name, rows in tables.items():
        tables[name] = generator.with_copies(rows)
    study_columns = (
        "condition_name index_year min_age washout_days followup_days needs_drug_cover"
    )
    return {
        **tables,
        "claim_adjustments": generator.with_copies(
            generator.adjustments(tables["outpatient_claims"])
        ),
        "drug_products": PRODUCTS,
        "condition_ranges": _make_numbered_records(
            "range_id", "condition_name code_lo code_hi", RANGES
        ),
        "condition_weights": _make_numbered_records(
            "position", "condition_name weight severe_form", WEIGHTS
        ),
        "study_definitions": _make_numbered_records("study_id", study_columns, STUDIES),
    }


class _MessyDataGenerator(Random):
    def near(self, index_day: int) -> int:
        return index_day + self.choice([-1, 1]) * self.choice(BOUNDARY_DAY_OFFSETS)

    def date(self, offset: int) -> str | None:
        variants = [day(offset), f" {day(offset)} ", self.choice(BAD_DATES)]
        return self.choices(variants, [18, 1, 1])[0]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def summaries(self, person, index_day: int) -> list[dict]:
        birth_dates = ["19440101", "19240229", "19300615", "19341231", "19350101"] * 4
        birth_dates += ["19440102", "18981231", "20100101", "1930", None]
        demographic_values = {
            "born": birth_dates,
            "bene_sex_ident_cd": ["1", "2"] * 6 + ["0", None],
            "bene_race_cd": ["1", "1", "1", "2", "3", "4", "5", ""],
            "sp_state_code": ["01"] * 12 + ["1", None],
        }
        base_demographics = {
            name: self.choice(values) for name, values in demographic_values.items()
        }
        rows = []
        for year in (2008, 2009, 2010):
            for _ in range(self.choice([0] + [1] * 20 + [2, 2, 3])):
                fields = {
                    name: (
                        self.choice(values)
                        if self.random() < 0.05
                        else base_demographics[name]
                    )
                    for name, values in demographic_values.items()
                }
                for flag in (
                    "sp_depressn",
                    "sp_diabetes",
                    "sp_chf",
                    "sp_copd",
                    "sp_alzhdmta",
                ):
                    fields[flag] = self.choice(["1", "2", "2", "", " 1", None])
                death_date = (
                    self.date(self.near(index_day)) if self.random() < 0.1 else None
                )
                rows.append(
                    summary(
                        person,
                        year,
                        died=death_date,
                        months=self.choice(COVERAGE_MONTHS),
                        **fields,
                    )
                )
        return rows

    def claim(self, person, start: int, *codes: str) -> dict:
        extra_codes = self.choices(
            OTHER_CODES * 5 + DEPRESSION_CODES, k=self.choice([0, 1, 2, 3, 7])
        )
        end_date = self.date(start + self.choice([-2, 0, 0, 1, 28, 29, 30]))
        return claim(
            person,
            self.date(start),
            *extra_codes,
            *codes,
            end=end_date,
            clm_id=self.choice([None, ""] + [str(self.randrange(1500))] * 30),
            segment=self.choice(["1"] * 12 + ["2", "01", None]),
            prvdr_num=self.choice([None, "", *[f"H{n}" for n in range(90)]]),
            clm_pmt_amt=self.choice(AMOUNTS),
            clm_admsn_dt=self.date(start),
            nch_bene_dschrg_dt=end_date,
        )

    def fill(self, person, index_day: int) -> dict:
        ndc = self.choice([product["ndc"] for product in PRODUCTS] + ["1", None])
        start = self.near(index_day)
        if ndc in ("000", "001", "002", "003") and self.random() < 0.8:
            start = index_day + self.choice(BOUNDARY_DAY_OFFSETS)
        return fill(
            person,
            self.date(start),
            ndc,
            self.choice(DAYS_SUPPLY_VALUES),
            pde_id=self.choice([None] + [str(self.randrange(4000))] * 20),
            qty_dspnsd_num=self.choice(AMOUNTS),
            tot_rx_cst_amt=self.choice(AMOUNTS),
        )

    def adjustments(self, claims: list[dict]) -> list[dict]:
        targets = self.sample(claims, len(claims) // 4) + [
            claim("P000", 0),
            claim("P003", 0),
        ]
        feed = []
        for adj_id in range(2 * len(targets)):
            target = self.choice(targets)
            person = self.choice([target, target, target, self.choice(claims)])[
                "desynpuf_id"
            ]
            received_ts = datetime(2011, 1, 1, tzinfo=timezone.utc) + timedelta(
                self.randrange(4)
            )
            feed.append(
                self.claim(person, self.near(0))
                | {name: target[name] for name in ("clm_id", "segment")}
                | {
                    "adj_id": adj_id,
                    "received_ts": received_ts,
                    "adj_action": self.choice(
                        ["add", "replace", "void"] * 5 + ["VOID", None]
                    ),
                }
            )
        return feed


def _make_numbered_records(
    id_column: str, columns: str, rows: list[tuple]
) -> list[dict]:
    return [
        {id_column: n, **dict(zip(columns.split(), row))}
        for n, row in enumerate(rows, start=1)
    ]
