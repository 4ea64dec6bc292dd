"""DuckDB SQL that states what some queries return, used to test them.

Each ``<query>.sql`` file beside this module is a self-contained SELECT over
views named ``conversion_table``, ``orders_table``, ``spend_table`` and
``targets_table``.  It is written independently of the DataFrame code, so
agreement between the two is evidence that both read the rules the same way.
A statement built on another query's result names it as ``{{query}}``; the
other statement is put there as a subquery.  ``parts/`` holds statements that several
queries share.
"""

from __future__ import annotations

import os
import re

HERE = os.path.dirname(os.path.abspath(__file__))


INCLUDE = re.compile(r"\{\{([\w/]+)\}\}")


def expected_sql(name: str) -> str:
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    return INCLUDE.sub(lambda m: "\n" + expected_sql(m.group(1)) + "\n", text)


def all_expected_sql() -> dict[str, str]:
    names = sorted(f[:-4] for f in os.listdir(HERE) if f.endswith(".sql"))
    return {name: expected_sql(name) for name in names}
