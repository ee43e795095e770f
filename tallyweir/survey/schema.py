"""Survey columns and the schemas of the processed and normalized tables."""

from __future__ import annotations

from typing import NamedTuple

from tallyweir.functions.text import snake_name
from tallyweir.operators.constraints import Table

# Header names of the eight questions that are kept from an upload.
ANSWER_HEADERS = (
    "YearsCode",
    "YearsCodePro",
    "Country",
    "EdLevel",
    "LanguageHaveWorkedWith",
    "DatabaseHaveWorkedWith",
    "LanguageWantToWorkWith",
    "DatabaseWantToWorkWith",
)
ANSWER_COLUMNS = tuple(map(snake_name, ANSWER_HEADERS))
YEAR_ANSWERS = ANSWER_COLUMNS[:2]
TEXT_ANSWERS = ANSWER_COLUMNS[2:4]
LIST_ANSWERS = ANSWER_COLUMNS[4:]

# Whole-cell values that mean "no answer", and the delimiter between list items.
MISSING_MARKERS = ("", "NA")
ITEM_SEPARATOR = ";"

PROCESSED_SCHEMA = ", ".join(
    [f"{name} int" for name in YEAR_ANSWERS]
    + [f"{name} string" for name in TEXT_ANSWERS]
    + [f"{name} array<string>" for name in LIST_ANSWERS]
)


class Dimension(NamedTuple):
    """A dimension table of ids and names, with its Parquet folder and database table name."""

    kind: str
    folder: str
    table: str

    @property
    def id_column(self) -> str:
        return f"{self.kind}_id"


class Bridge(NamedTuple):
    """A bridge table linking answers to the items of one list `column`."""

    folder: str
    table: str
    column: str
    dimension: Dimension


COUNTRY = Dimension("country", "countries", "countries")
LANGUAGE = Dimension("language", "lang", "languages")
DATABASE = Dimension("database", "db", "databases")
DIMENSIONS = (COUNTRY, LANGUAGE, DATABASE)
TECHNOLOGIES = (LANGUAGE, DATABASE)

FACT_TABLE = "answers"
BRIDGES = (
    Bridge("lah", "answer_languages_have", "language_have_worked_with", LANGUAGE),
    Bridge("law", "answer_languages_want", "language_want_to_work_with", LANGUAGE),
    Bridge("dah", "answer_databases_have", "database_have_worked_with", DATABASE),
    Bridge("daw", "answer_databases_want", "database_want_to_work_with", DATABASE),
)

# The eight normalized tables by folder name, with parent tables before the tables that reference them.
NORMALIZED_TABLES = {
    **{
        dim.folder: Table(dim.table, "id int, name string", ["id"], unique=["name"])
        for dim in DIMENSIONS
    },
    FACT_TABLE: Table(
        FACT_TABLE,
        "id bigint, years_code int, years_code_pro int, country_id int, ed_level string",
        ["id"],
        foreign_keys={COUNTRY.id_column: COUNTRY.table},
    ),
    **{
        bridge.folder: Table(
            bridge.table,
            f"answer_id bigint, {bridge.dimension.id_column} int",
            ["answer_id", bridge.dimension.id_column],
            foreign_keys={
                "answer_id": FACT_TABLE,
                bridge.dimension.id_column: bridge.dimension.table,
            },
        )
        for bridge in BRIDGES
    },
}


def get_technology_columns(technology: Dimension) -> list[str]:
    """Return the "have worked with" and "want to work with" columns for `technology`, in that order."""
    return [bridge.column for bridge in BRIDGES if bridge.dimension == technology]
