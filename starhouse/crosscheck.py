"""Reference SQL queries for cross-checking job output with DuckDB.

Each package keeps these in its ``sql`` directory, named after the job. They read the raw feeds as views
and are written for clarity, not for scale. They may use the tables defined in ``plans/sql/star_tables.sql``
and the macros below, such as ``@date(order_date)``.
"""

import re
from importlib.resources import files
from string import ascii_lowercase, ascii_uppercase

from starhouse.functions.parsing import MISSING_TOKENS

_DAY_FIRST = r"( [0-9]|[0-9]{1,2})/[0-9]{1,2}/[0-9]{4}"
_YEAR_FIRST = r"[0-9]{4}-[0-9]{1,2}-( [0-9]|[0-9]{1,2})"
_TIME_OF_DAY = r"([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"

# "$" is a placeholder for the column name.
SQL_MACROS = {
    "text": f"CASE WHEN $ NOT IN {MISSING_TOKENS} THEN $ END",
    "folded": f"translate(trim($, ' '), '{ascii_uppercase}', '{ascii_lowercase}')",
    "date": f"""CAST(CASE
        WHEN contains($, '0000') THEN NULL
        WHEN regexp_full_match($, '{_DAY_FIRST}') THEN try_strptime(trim($), '%d/%m/%Y')
        WHEN regexp_full_match($, '{_YEAR_FIRST}') THEN try_strptime(replace($, ' ', ''), '%Y-%m-%d')
    END AS DATE)""",
    "timestamp": rf"""CASE
        WHEN contains($, '0000') THEN NULL
        WHEN regexp_full_match($, '{_DAY_FIRST}(\s+{_TIME_OF_DAY})?')
            THEN try_strptime(trim($), ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y'])
    END""",
    "numeric": r"regexp_full_match($, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')",
    "money": """CAST(CASE
        WHEN @numeric($) AND abs(TRY_CAST(trim($) AS DECIMAL(18, 2))) < 100000000
            THEN TRY_CAST(trim($) AS DECIMAL(18, 2))
    END AS DECIMAL(10, 2))""",
}


def crosscheck_sql(package: str, name: str) -> str:
    """Load ``<package>/sql/<name>.sql`` as an executable query."""
    return with_star_tables(_read_sql(package, name))


def with_star_tables(query: str) -> str:
    """Prepend the star-schema table definitions and expand macros so that the query runs on the raw feeds."""
    return _expand_macros(
        f"{_read_sql('plans', 'star_tables')}SELECT * FROM (\n{query})"
    )


def _read_sql(package: str, name: str) -> str:
    return (
        files("starhouse")
        .joinpath(package, "sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def _expand_macros(sql: str) -> str:
    return re.sub(
        r"@(\w+)\((\w+)\)",
        lambda match: f"({_expand_macros(SQL_MACROS[match[1]].replace('$', match[2]))})",
        sql,
    )
