"""Reference SQL (DuckDB dialect) that states the result of many jobs independently.

Each ``sql/<name>.sql`` file is one statement over the input tables registered as views
under their own names. ``{{fragment}}`` inside a file is replaced by the parenthesised text
of ``sql/<fragment>.sql`` (staged lines, curated rows, current rows ...). Tests run these
statements with DuckDB and compare the answers with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
FRAGMENTS = ("staged_lines", "curated_listings", "current_listings", "prepared_frame",
             "index_links", "landed_pairs")


def _raw(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def expand(name: str) -> str:
    """The statement of ``sql/<name>.sql`` with its fragments expanded."""
    text = _strip_comments(_raw(name))
    for _ in range(6):
        found = re.findall(r"\{\{(\w+)\}\}", text)
        if not found:
            break
        for frag in set(found):
            body = _strip_comments(_raw(frag)).strip()
            text = text.replace("{{" + frag + "}}", "(" + body + ")")
    return text.strip()


def reference_queries() -> dict[str, str]:
    """Every query name with reference SQL, mapped to its expanded statement."""
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.stem in FRAGMENTS and not path.stem == "current_listings":
            continue
        out[path.stem] = expand(path.stem)
    return out
