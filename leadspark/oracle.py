"""Collects the reference SQL kept beside each operator module.

Each operator module may define top-level ``*_SQL`` constants: DuckDB SQL
over the raw tables (as views named after the tables) that states what the
operator returns. Tests compare operators with these statements.
"""

from __future__ import annotations

import importlib

SQL_MODULES = ["leadspark.operators.ledger_sql", "leadspark.operators.leads_sql", "leadspark.operators.more_sql",
               "leadspark.operators.imports_sql", "leadspark.operators.services_sql"]


def all_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for name in SQL_MODULES:
        try:
            mod = importlib.import_module(name)
        except ImportError:
            continue
        out.update(getattr(mod, "QUERIES", {}))
    return out
