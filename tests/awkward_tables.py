"""Synthetic source tables, sampled from small value pools to get many nulls, ties and duplicates."""

from __future__ import annotations

from itertools import product
from pathlib import Path
from random import Random

from isopleth.sources.adaptation import MEMBER_PATHS
from isopleth.sources.catalog import SCHEMAS
from isopleth.sources.indicators import SERIES
from tests.files import edge_case_deliveries, edge_case_releases
from tests.support import at, write_parquet

NAN = float("nan")

COUNTRIES = [
    ("COD", 180, "DR Congo", "Africa", "Middle Africa", "congo.*dem|dem.*congo"),
    ("COG", 178, "Congo Republic", "Africa", "Middle Africa", r"^congo, rep\."),
    ("NER", 562, "Niger", "Africa", "Western Africa", r"\bniger\b"),
    ("NGA", 566, "Nigeria", "Africa", "Western Africa", "nigeria"),
    ("KEN", 404, "Kenya", "Africa", "Eastern Africa", "(unclosed"),
    ("CIV", 384, "Côte d'Ivoire", "Africa", None, "ivoire|ivory"),
    ("GEO", 268, "Georgia", "Asia", "Western Asia", ""),
    ("USA-GA", 3000000001, "Georgia", "America", "Northern America", None),
    ("NOR", 578, "Norway", "Europe", "Northern Europe", "nor(way|ge)"),
    ("nor", 579, "Norwax", "Europe", "Northern Europe", None),
    ("FJI", 242, "fji", "Oceania", "", "republic"),
]
CODES = [row[0] for row in COUNTRIES] + [
    "COD",
    "COD",
    "NER",
    None,
    "",
    " NER",
    "XG-1",
    "0",
]
NAMES = [
    *(row[2] for row in COUNTRIES),
    *(
        None,
        "",
        " ",
        "Total",
        "TOTAL",
        "Congo, D.R.",
        "Congo, Rep.",
        "  NIGER ",
        "ner",
        "NOR",
    ),
    *(
        "Republic of Niger",
        "CÔTE D'IVOIRE",
        "Cote d'Ivoir",
        "Kenia",
        "Kenya\u00a0",
        "Norwaz",
    ),
    *("Gorgia", '1/ See the note on Nigeria,\nand "others".'),
]
HAZARDS = ["Drought", "Storm", "Flood"] * 3
HAZARDS += ["Wildfire", "flood", " Storm", "", " ", "Total", None]
PLACES = [
    None,
    "",
    "NA",
    " padded ",
    'a "quoted", place',
    "back\\slash\\",
    "two\r\nlines",
]
PLACES += ["河口", "#1"]
AMOUNTS = [None, None, -1, 0, 5, 5, 70, 1200, 3_000_000_000]
MEASURES = [None, NAN, 0.0, 0.25, 1.015, 2.5, 2.5, 47.125, 100.0, 5000.0]
CELLS = [
    None,
    "",
    " ",
    "--",
    "n/a",
    "nan",
    "1d",
    "0",
    "1,234.500",
    "-3.200",
    " 7.5 ",
    "2.5e3",
]
CELLS += [
    "2.5e-3",
    "+4",
    ".5",
    "5.",
    "1-2",
    "0x10",
    "Infinity",
    "1 000",
    "\t8",
    "9\n",
    "١٢",
]
MOMENTS = [
    at(text)
    for text in (
        "2019-12-31T23:59:59.999999",
        "2021-12-31T23:00",
        "2022-01-01",
        "2022-06-30T23:59:59",
        "2022-07-01",
        "2022-11-27T23:59:59",
        "2022-11-28",
        "2022-12-01",
        "2023-02-01T12:00:00.000001",
    )
]
INDEX_YEARS = [f"y{year}" for year in range(1995, 2021)]
OUTLOOK_YEARS = [f"y{year}" for year in range(2008, 2028)]


def write_all(folder: Path, seed: int, empty: bool = False) -> None:
    """Write all thirteen tables as Parquet, with a schema but no rows if ``empty`` is set."""
    year_cols = {
        "index_scores": [f"{name} double" for name in INDEX_YEARS],
        "outlook": [f"{name} string" for name in OUTLOOK_YEARS],
    }
    for name, rows in draw_all(seed).items():
        schema = ", ".join([SCHEMAS[name], *year_cols.get(name, [])])
        write_parquet(folder / f"{name}.parquet", schema, [] if empty else rows)


def draw_all(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of each table, in no particular order."""
    rng = Random(seed)

    def sample_rows(
        keys: dict[str, list], fraction: float, duplicates: int = 0, **pools: list
    ) -> list[dict]:
        """Generate a row for a random fraction of the key combinations, then add duplicates."""
        rows = [
            dict(zip(keys, key, strict=True))
            | {col: rng.choice(pool) for col, pool in pools.items()}
            for key in product(*keys.values())
            if rng.random() < fraction
        ]
        rows += rng.choices(rows, k=duplicates)
        return rng.sample(rows, len(rows))

    def sample_seq_rows(count: int, **pools: list) -> list[dict]:
        return sample_rows({"seq": list(range(-3, count))}, 0.9, **pools)

    country_cols = [
        "iso3",
        "iso_numeric",
        "name_short",
        "continent",
        "un_region",
        "name_pattern",
    ]
    location_ids = [row[1] for row in COUNTRIES] + list(range(900, 906))
    projections = sample_rows(
        {
            "loc_id": location_ids,
            "variant": ["Medium", "High", "medium"],
            "year": [2022, 2030, 2050],
        },
        0.85,
        duplicates=20,
        location=["Niger", "China, Macao SAR", "World", ""],
        population_1jan=[*MEASURES, 1500.0, 2500.0],
        median_age=MEASURES,
    )
    parent_ids = {
        loc_id: rng.choice([*location_ids, None, 999]) for loc_id in location_ids
    }
    for row in projections:
        row["parent_id"] = parent_ids[row["loc_id"]] if row["year"] != 2030 else None

    return {
        "countries": [dict(zip(country_cols, row, strict=True)) for row in COUNTRIES],
        "disasters": sample_rows(
            {"record_id": list(range(300)), "updated_at": MOMENTS},
            0.2,
            duplicates=60,
            disaster_id=[None, *range(40)],
            year=[
                None,
                202,
                1999,
                2000,
                2008,
                2016,
                2019,
                2020,
                2020,
                2021,
                2022,
                2202,
            ],
            disaster_type=HAZARDS,
            disaster_subtype=[None, "Multi-year", "multi-year", "River"],
            iso_code=CODES,
            location=PLACES,
            total_deaths=AMOUNTS,
            total_affected=AMOUNTS,
            damage_kusd=AMOUNTS,
        ),
        "indicators": sample_seq_rows(
            600,
            db_code=[2, 2, 2, 57],
            indicator=[*SERIES.values(), "sp.pop.totl", "a/b=c %", ""],
            iso_code=CODES,
            country_name=NAMES,
            year=[2020, 2021, 2022],
            value=[*MEASURES, -4.0],
            fetched_at=MOMENTS,
        ),
        "country_panel": sample_rows(
            {
                "country": [
                    "Africa",
                    "Asia",
                    "North America",
                    "africa",
                    "Central African Republic",
                ]
                + [f"Land {n}" for n in range(16)],
                "year": [1799, 1800, 1989, 1990, 2000, 2015, 2016, 2019, 2020, 2021],
            },
            0.85,
            iso_code=CODES,
            population=MEASURES,
            co2=MEASURES,
            co2_per_capita=MEASURES,
            coal_co2=MEASURES,
            fossil_electricity=MEASURES,
            renewables_electricity=MEASURES,
        ),
        "index_scores": sample_rows(
            {
                "member_path": [
                    *list(MEMBER_PATHS.values())[:-1],
                    "old/resources/gain/gain.csv",
                ],
                "iso3": sorted(set(CODES) - {None}),
            },
            0.9,
            name=NAMES,
            **dict.fromkeys(INDEX_YEARS, [*MEASURES, 0.125, 0.125, 70.05]),
        ),
        "projections": projections,
        "outlook": sample_seq_rows(
            70,
            iso=CODES,
            subject_code=["NGDPD", "NGDPD", "NGDPDPC", "NGDPDPC", "ngdpd", None],
            units=[None, "", "dollars"],
            **dict.fromkeys(OUTLOOK_YEARS, CELLS),
        ),
        "minerals": sample_seq_rows(
            200,
            workbook_id=[1, 2, 3],
            sheet=["Cobalt", "Lithium (Li2O)", "Gold", "cobalt"],
            country=NAMES,
            unit=["t", "t", "", None],
            production_2020=AMOUNTS,
            share_pct=MEASURES,
        ),
        "income_groups": sample_seq_rows(
            30,
            code=CODES,
            region_name=[None, "North", "South"],
            income_group=[None, "", "Low income", "Low income", "High income"],
        ),
        "debt_grid": sample_seq_rows(
            40,
            c0=NAMES,
            c2=[None, "", "…", "Low", "Moderate", "High", "In debt distress", "high"],
        ),
        "geometries": sample_seq_rows(30, geom=PLACES, iso_code=CODES),
        "source_files": edge_case_deliveries(),
        "release_files": edge_case_releases(),
    }
