"""Executable specifications that define each job's expected output in DuckDB SQL.

A job's specification is the ``<job>.sql`` file next to its code. It is written for clarity rather
than speed, shares no logic with the Spark code, and reads each table through a view of the same
name. The tests compare every job's output with its specification.

In these files, ``@query(name)`` inlines another specification as a subquery. All other
``@name(...)`` macros expand to the expressions in :data:`SQL_MACROS`.
"""

import re
from functools import cache
from pathlib import Path

SQL_MACROS = {
    "strip": r"regexp_replace($1, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')",
    "fold": "lower(@strip($1))",
    "title": r"""coalesce(array_to_string(list_transform(
        regexp_extract_all($1, '\pL+|\PL+'),
        lambda run: if(regexp_matches(run, '^\pL'), upper(run[1]) || lower(run[2:]), run)
    ), ''), '')""",
    "month": "strftime($1, '%Y-%m')",
    "known_zone": """($1 IN (
        SELECT name FROM pg_timezone_names() WHERE name NOT LIKE 'SystemV/%' AND (
            length(name) != 3 OR name SIMILAR TO 'UTC|UCT|GMT|[CEMW]ET|[EHM]ST|PRC|RO[CK]'
        )
    ))""",
    "local": "timezone(if(@known_zone($2), $2, 'UTC'), timezone('UTC', $1))",
    "jakarta": "timezone('Asia/Jakarta', timezone('UTC', $1))",
    "timestamp": r"""CASE WHEN trim($1, ' ') NOT LIKE '0000%' AND regexp_full_match(
        trim($1, ' '),
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?'
        || '(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?)?'
    ) THEN try_cast(regexp_replace(trim($1, ' '), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
        - coalesce(try_cast(regexp_extract($1, '\+(\d\d:\d\d) *$', 1) || ':00' AS INTERVAL), '0s')
        + coalesce(try_cast(regexp_extract($1, '-(\d\d:\d\d) *$', 1) || ':00' AS INTERVAL), '0s')
    END""",
    "date": r"if($1 SIMILAR TO '\d{4}-\d\d-\d\d' AND $1 >= '0001', try_cast($1 AS DATE), NULL)",
    "integer": r"try_cast(regexp_extract($1, '^(-?\d{1,18})(\.0)?$', 1) AS BIGINT)",
    "flag": "coalesce(lower($1) IN ('true', '1', 'yes'), false)",
}

_MACRO_CALL_PATTERN = re.compile(r"@(\w+)\(([^()]*)\)")


@cache
def specification_files() -> dict[str, Path]:
    """Return the path of every specification in the package, keyed by name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_specification(name: str) -> str:
    """Load a specification as a self-contained DuckDB query."""
    return expand_macros(specification_files()[name].read_text(encoding="utf-8"))


def expand_macros(sql: str) -> str:
    """Recursively expand the ``@`` macros in a query to plain SQL."""

    def expand_call(call: re.Match[str]) -> str:
        name = call[1]
        arguments = [argument.strip() for argument in call[2].split(",")]
        if name == "query":
            return f"(\n{load_specification(arguments[0])})"
        return expand_macros(
            re.sub(
                r"\$(\d)", lambda match: arguments[int(match[1]) - 1], SQL_MACROS[name]
            )
        )

    return _MACRO_CALL_PATTERN.sub(expand_call, sql)
