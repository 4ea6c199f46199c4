"""Reference SQL for DuckDB: independent statements of what the queries return.

Each file states one query in plain SQL over the source tables registered as
views under their own names. The statements are written in a different form
from the Spark plans (self-joins instead of window ranks, outer joins instead
of pivots, integer arithmetic instead of decimal rounding) so that comparing
the two checks something. ``${as_of}`` and ``${exclude}`` are filled in from
the run settings.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

from prognos.settings import RunSettings

_DIR = Path(__file__).parent


def sql_literal_list(values) -> str:
    """A SQL list of string literals; an empty list matches nothing."""
    quoted = ["'" + v.replace("'", "''") + "'" for v in values]
    return ", ".join(quoted) if quoted else "NULL"


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def reference_sql(name: str, settings: RunSettings | None = None) -> str:
    """The reference statement ``name`` with the run settings filled in.

    A statement may embed another one as ``${report_<name>}``, which is how
    the digest statement is assembled from the seven report statements.
    """
    s = settings or RunSettings()
    text = (_DIR / f"{name}.sql").read_text(encoding="utf-8")
    values = {"as_of": s.as_of.isoformat(sep=" "), "exclude": sql_literal_list(s.exclude)}
    for other in available():
        marker = "${report_" + other + "}"
        if marker in text:
            values["report_" + other] = _strip_comments(reference_sql(other, s))
    return Template(text).substitute(values)


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))
