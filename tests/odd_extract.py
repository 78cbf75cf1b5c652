"""Generate a small extract with frequent data quality issues and duplicate ids, times and costs.

All people, records and corrupted strings are synthetic test data.
"""

import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardhouse.schema import CONDITIONS, ENCOUNTERS, OBSERVATIONS, PATIENTS, PROVIDERS
from wardhouse.sources.extract import UPDATE_TABLES

EDGE_CASE_TEXTS = (
    *(
        None,
        None,
        "",
        " ",
        "NA",
        "null",
        "#N/A N/A",
        "na",
        "É",
        "é",
        "\U0001f600",
        "ａ",
    ),
    *(
        'say "ah", twice',
        "two\nlines",
        "back\\slash\\",
        "x" * 51,
        "\U0001f600" * 255,
        "y" * 256,
    ),
)
EDGE_CASE_TIMES = (
    *(None, None, "", "03/14/2021", "2021-02-30", "2021-03-14Tpending", "9999-12-31"),
    *("1677-12-31", "2021-03-14T24:00:00", "2021-03-14T10:00:00+18:00", " 2021-03-14"),
    *(
        "2021-03-14\n",
        "2021-03-14Z",
        "1900-01-01",
        "1899-12-31T23:59:59-00:01",
        "2020-02-29",
    ),
    *("2025-01-01", "2025-01-02", "2026-06-01T00:00:00.123456789+17:59"),
)
EDGE_CASE_NUMBERS = (
    *(None, None, "", "<5", "7,2", "$8", "1d", "NaN", "Infinity", "1e999", "7\n", "٣"),
    *(
        "7.",
        ".5",
        " 1.25e3 ",
        "+3",
        "1.005",
        "-0.004",
        "-0.00",
        "-12.345",
        "0e99",
        "1e-30",
    ),
)
EDGE_CASE_ZIPS = ("01.0", "1.0.0", "1.05", "9" * 50 + ".0")
HUGE_COSTS = ("99999999.995", "100000000", "-1e12")
DIAGNOSES = {
    "44054006": ("Type 2 DM", "Adult diabetes", None),
    "E11": ("Sugar disorder",),
    "E13": (None,),
    "e11": ("Sugar disorder",),
    "E11.9": ("Diabetic state", "diabetes, plain"),
    "0073": ("PREDIABETES", "Prediabetes "),
    "81": ("DİABETES",),
    "82": ("Kidney at 15% of normal", "kidney\nstrain"),
    "83": ("Ache_of (.*) knee",),
    "84": ("Ache of knee",),
    "shared": (None,),
    "z" * 256: ("Long code",),
}
RULES = (
    *(
        ("diabetes", "text", "Diabetes"),
        ("diabetes", "code", "E11"),
        ("diabetes", "code", "E11"),
    ),
    *(
        ("diabetes", "code", "44054006"),
        ("organ/loss", "text", "% OF"),
        ("007", "text", "e"),
    ),
    *(("literal", "text", "_of (.*)"), ("", "text", ""), ("nothing", "code", "absent")),
    *(
        ("nothing", "regex", ".*"),
        ("tests", "text", "hba1c"),
        ("dotted", "text", "dİa"),
    ),
)


class _Generator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.counters = dict.fromkeys("pde", 0)

    def mostly(
        self, default: object, edge_cases: tuple, edge_case_rate: float = 0.06
    ) -> object:
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else default
        )

    def text(self, *choices: str | None) -> str | None:
        return self.mostly(self.random.choice(choices), EDGE_CASE_TEXTS)

    def new_id(self, prefix: str) -> str | None:
        self.counters[prefix] += 1
        return self.mostly(
            f"{prefix}{self.counters[prefix]}", (None, "", self.known_id(prefix)), 0.15
        )

    def known_id(self, prefix: str) -> str | None:
        """Sample an id from a skewed distribution in which the lowest ids are hot keys."""
        number = 1 + int(self.counters[prefix] * self.random.random() ** 3)
        return self.mostly(
            f"{prefix}{number}", (None, "", "stranger", f"{prefix}1 ", "NA")
        )

    def moment(self) -> datetime:
        """Sample a timestamp in coarse steps around a few year boundaries, so ties are common."""
        year = self.random.choice((2017, 2019, 2020, 2022, 2024))
        step = self.random.randint(-4, 8)
        return datetime(year, 1, 1) + step * timedelta(
            hours=self.random.choice((6, 120))
        )

    def written(self, timestamp: datetime, edge_case_rate: float = 0.12) -> str | None:
        formatted = (
            f"{timestamp:%Y-%m-%dT%H:%M:%S}Z",
            f"{timestamp:%Y-%m-%d %H:%M:%S}.5",
            f"{timestamp - timedelta(hours=5):%Y-%m-%dT%H:%M:%S}-05:00",
            f"{timestamp + timedelta(hours=9.5):%Y-%m-%dT%H:%M:%S}+09:30",
            f"{timestamp:%Y-%m-%d}",
        )
        return self.mostly(
            self.random.choice(formatted), EDGE_CASE_TIMES, edge_case_rate
        )

    def cost(self) -> str | None:
        valid_cost = self.random.choice(
            ("100", "100", f"{self.random.uniform(0, 9000):.2f}")
        )
        return self.mostly(valid_cost, EDGE_CASE_NUMBERS + HUGE_COSTS, 0.1)

    def patient(self) -> dict:
        birthdate = self.random.choice(
            ("1925-05-05", "1935-01-01", "1935-01-02", "2000-02-29")
        )
        return {
            "id": self.new_id("p"),
            "birthdate": self.mostly(birthdate, EDGE_CASE_TIMES, 0.2),
            "deathdate": self.mostly(
                None, ("2020-01-01", "2022-01-02", "deceased"), 0.3
            ),
            "first_name": self.text("Ada", " ADA ", "Bo", "Cy", "Di"),
            "last_name": self.text(*(f"Name{n}" for n in range(7)), "NAME1"),
            "marital": self.text("M", "S", None),
            "gender": self.text("F", "M"),
            "state": self.text("North", "North", "North", "north", "South"),
            "zip": self.text(*(f"0{n}" for n in range(7)), *EDGE_CASE_ZIPS),
            **{
                name: self.text("a", "b")
                for name in ("race", "ethnicity", "address", "city")
            },
        }

    def provider(self) -> dict:
        return {name: self.text("a", "b", None) for name in PROVIDERS.columns} | {
            "id": self.new_id("d")
        }

    def encounter(self) -> dict:
        start = self.moment()
        hours = self.random.choice((-6, 0, 6, 6, 24, 120, 240, 9000))
        return {
            "id": self.new_id("e"),
            "start_time": self.written(start),
            "stop_time": self.written(start + timedelta(hours=hours), 0.2),
            "patient": self.known_id("p"),
            "provider": self.known_id("d"),
            "encounterclass": self.text(
                "inpatient", "inpatient", "wellness", "INPATIENT"
            ),
            "base_encounter_cost": self.cost(),
            "total_claim_cost": self.cost(),
            "payer": self.text("a"),
            "reasoncode": self.text(None, *DIAGNOSES, "840001-8", "unlisted"),
        }

    def condition(self) -> dict:
        code = self.random.choice(list(DIAGNOSES))
        return {
            "start_date": self.written(self.moment(), 0.2),
            "patient": self.known_id("p"),
            "encounter": self.known_id("e"),
            "code": self.mostly(code, (None, "")),
            "description": self.random.choice(DIAGNOSES[code]),
        }

    def observation(self) -> dict:
        valid_value = f"{self.random.gauss(7, 1):.1f}"
        return {
            "obs_time": self.written(self.moment()),
            "patient": self.known_id("p"),
            "encounter": self.mostly(self.known_id("e"), (None,), 0.3),
            "code": self.mostly(
                "840001-8", (None, "shared", "E08", "pulse", "pulse"), 0.4
            ),
            "description": self.text("HbA1c", "Self-care for diabetes"),
            "obs_value": self.mostly(
                valid_value, (*EDGE_CASE_NUMBERS, *EDGE_CASE_TEXTS, "9999", "71"), 0.25
            ),
            "units": self.text("%", "%", "%", "mmol/mol", None),
            "obs_type": self.mostly(
                "numeric", ("text", "text", "Numeric", "date", None), 0.2
            ),
        }

    def repeated(self, records: list[dict]) -> list[dict]:
        records = (
            records
            + self.random.choices(records, k=len(records) // 10)
            + records[:1] * 5
        )
        self.random.shuffle(records)
        return records

    def updates(
        self, make_record: Callable[[], dict], prefix: str | None, count: int
    ) -> list[dict]:
        records = []
        for update_id in range(count):
            extract_date = date(2024, 12, self.random.randint(28, 31))
            record = {
                "update_id": update_id,
                "extract_date": extract_date,
            } | make_record()
            if prefix and self.random.random() < 0.7:
                record["id"] = self.known_id(prefix)
            records.append(record)
        return records


def write_edge_case_extract(output_dir: Path, seed: int = 1, size: int = 1) -> None:
    """Write all input tables as Parquet. The tables are empty if `size` is 0."""
    generator = _Generator(seed)
    feed_specs = (
        (PATIENTS, generator.patient, "p", 160),
        (PROVIDERS, generator.provider, "d", 25),
        (ENCOUNTERS, generator.encounter, "e", 900),
        (CONDITIONS, generator.condition, None, 500),
        (OBSERVATIONS, generator.observation, None, 2500),
    )

    def write_table(name: str, records: list[dict], columns: list[str]) -> None:
        types = {"update_id": pa.int64(), "extract_date": pa.date32()}
        schema = pa.schema(
            (column, types.get(column, pa.string())) for column in columns
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )

    for feed, make_record, _, count in feed_specs:
        write_table(
            feed.name,
            generator.repeated([make_record() for _ in range(count * size)]),
            feed.columns,
        )
    for feed, make_record, prefix, count in feed_specs:
        if feed in UPDATE_TABLES:
            records = generator.repeated(
                generator.updates(make_record, prefix, count * size // 4)
            )
            write_table(
                UPDATE_TABLES[feed],
                records,
                ["update_id", "extract_date", *feed.columns],
            )
    columns = ["cohort", "rule_kind", "rule_value"]
    write_table(
        "cohort_rules", [dict(zip(columns, rule)) for rule in RULES if size], columns
    )
