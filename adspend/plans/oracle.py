"""Reference statements, in DuckDB SQL, of what some jobs return.

Each ``sql/<name>.sql`` file is a SELECT over the shared record rules in
``sql/log_records.sql`` (or over the tables directly when it starts with
``WITH`` or reads no log records).  They are kept beside the jobs as an
executable statement of the rules, and the tests compare the Spark
results with them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PREFIX = "log_records"
# Further shared definitions, appended to the prefix for the jobs that read them.
SHARED = {
          "registry_flags": ["new_audience", "new_click_audience", "new_audience_gated",
                             "new_click_audience_gated", "audience_unseen",
                             "hourly_report_with_registry"]}


# Jobs whose result is stated by another job's file.
SAME_AS = {}


def available() -> list[str]:
    files = [p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PREFIX and p.stem not in SHARED]
    return sorted([*files, *SAME_AS])


def reference_sql(name: str) -> str:
    name = SAME_AS.get(name, name)
    body = (SQL_DIR / f"{name}.sql").read_text()
    if body.lstrip().upper().startswith("-- STANDALONE"):
        return body
    parts = [(SQL_DIR / f"{PREFIX}.sql").read_text()]
    parts += [(SQL_DIR / f"{s}.sql").read_text() for s, users in SHARED.items() if name in users]
    return "\n".join([*parts, body])
