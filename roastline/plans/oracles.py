"""Reference SQL (DuckDB dialect) stating what a job returns.

Each ``<job>.sql`` file beside the job modules reads the raw tables registered as
views under their own names (shop_orders, order_lines, ...). Tests run them in
DuckDB and compare with the Spark job. ``{order_facts}`` stands for the opening in
``_order_facts.sql``, which most of them share.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files("roastline.plans.sql")
    facts = (folder / "_order_facts.sql").read_text(encoding="utf-8").strip()
    out = {}
    for entry in folder.iterdir():
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8").replace("{order_facts}", facts)
    return dict(sorted(out.items()))
