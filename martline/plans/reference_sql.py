"""Reference SQL for the reports, written for DuckDB over the same tables.

Each ``sql/<name>.sql`` states what the report of that name returns, over
views named after the tables. Shared steps (decoding logs or the change feed,
daily activity, sessions, the report range) live in ``sql/_<step>.sql`` as
common table expressions and are spliced in where ``<<step>>`` appears;
``<<day>>``-style markers take the report parameters. Tests compare each
report with its SQL.
"""

from __future__ import annotations

from pathlib import Path

from martline.plans import defaults as D

SQL_DIR = Path(__file__).with_name("sql")

FRAGMENTS = ("page_logs", "dau", "range", "sessions", "change_rows", "orders", "top_products", "dims", "snapshot_cells",
             "enrich", "search", "payments")

# Reports whose SQL is another report's: the stream must end equal to the job.
SAME_AS = {}


def _params(**overrides) -> dict[str, str]:
    start = overrides.pop("replay_start", D.REPLAY_START)
    params = {"day": D.DAY, "as_of": D.AS_OF, "days": D.DAYS, "num": D.NUM, "keyword": D.KEYWORD,
              "page_no": D.PAGE_NO, "page_size": D.PAGE_SIZE,
              "replay_start": ", ".join(f"({int(p)}, {int(o)})" for p, o in start.items())}
    params.update(overrides)
    return {k: str(v) for k, v in params.items()}


def sql_for(name: str, **params) -> str:
    """The reference SQL of one report, with its parameters filled in."""
    text = (SQL_DIR / f"{SAME_AS.get(name, name)}.sql").read_text()
    for fragment in FRAGMENTS:
        marker = f"<<{fragment}>>"
        if marker in text:
            body = (SQL_DIR / f"_{fragment}.sql").read_text()
            body = "\n".join(line for line in body.splitlines() if not line.startswith("--"))
            text = text.replace(marker, body.strip())
    for key, value in _params(**params).items():
        text = text.replace(f"<<{key}>>", value)
    return text


def names() -> list[str]:
    found = sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
    return sorted(found + list(SAME_AS))


def all_queries() -> dict[str, str]:
    return {name: sql_for(name) for name in names()}
