"""Reference SQL (DuckDB dialect) stating what a report returns, for testing the Spark plans.

Each ``<query>.sql`` file computes one query over the raw tables, written directly from
the query's definition and in a different form from the Spark plan. ``$name``
placeholders take the standard job parameters of :mod:`arari.plans.jobs`.
"""

from __future__ import annotations

from importlib import resources
from string import Template

from arari.plans import jobs


def parameters() -> dict[str, str]:
    return {
        "start": jobs.START.isoformat(),
        "end": jobs.END.isoformat(),
        "as_of": jobs.AS_OF.isoformat(),
        "trend_days": str(jobs.TREND_DAYS),
        "alert_days": str(jobs.ALERT_DAYS),
        "quality_as_of": jobs.QUALITY_AS_OF.isoformat(),
        "title": jobs.TITLE,
        "org_company": str(jobs.ORG_COMPANY),
        "org_warehouse": str(jobs.ORG_WAREHOUSE),
        "nest_start": jobs.NEST_START.isoformat(),
        "nest_end": jobs.NEST_END.isoformat(),
        "change_start": jobs.CHANGE_START.isoformat(),
        "change_end": jobs.CHANGE_END.isoformat(),
        "user_start": jobs.USER_START.isoformat(),
        "user_end": jobs.USER_END.isoformat(),
        "now": jobs.NOW.isoformat(sep=" "),
    }


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def render(name: str, **overrides: str) -> str:
    """The SQL of ``name`` with parameters and the shared fragments (``$org_day``, ``$series``) filled in."""
    values = {**parameters(), **overrides, "org_day": _read("_org_day"), "series": _read("_series"), "titled": _read("_titled")}
    return Template(_read(name)).substitute(values)


def oracle_queries() -> dict[str, str]:
    """Every available reference query, rendered with the standard parameters."""
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            name = entry.name[: -len(".sql")]
            out[name] = render(name)
    return out
