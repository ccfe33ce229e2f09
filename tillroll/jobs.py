"""All ready-made jobs by name: ``<domain>_<analysis>`` -> ``job(spark, data_dir)``.

Each job reads the raw tables it needs from ``data_dir`` and runs its
analysis with default parameters; the name's first word is the domain.
"""

from __future__ import annotations

from tillroll.plans import activity, audit, base, delivery, loyalty, retail, rules, subscription, trends, workload
from tillroll.streaming import basket_archive, current_plan, hourly_revenue, runs_clean, visit_streaks


def _collect(domain: str, module) -> dict:
    jobs = {}
    for attr in dir(module):
        if attr.endswith("_job") and not attr.startswith("_"):
            jobs[f"{domain}_{attr[: -len('_job')]}"] = getattr(module, attr)
    return jobs


def describe(name: str) -> str:
    """First docstring line of a job, or of the analysis it runs."""
    job = JOBS[name]
    doc = job.__doc__
    if not doc:
        module = __import__(job.__module__, fromlist=["_"])
        analysis = getattr(module, job.__name__[: -len("_job")], None)
        doc = getattr(analysis, "__doc__", None) or ""
    lines = doc.strip().splitlines()
    return lines[0] if lines else ""


JOBS = {
    **_collect("loyalty", loyalty),
    **_collect("delivery", delivery),
    **_collect("subscription", subscription),
    **_collect("retail", retail),
    **_collect("loyalty", activity),
    **_collect("delivery", workload),
    **_collect("subscription", base),
    **_collect("retail", trends),
    **_collect("retail", rules),
    "orphan_key_audit": audit.orphan_key_audit_job,
    "delivery_runs_stream_clean": runs_clean.runs_stream_clean_job,
    "loyalty_visit_streaks": visit_streaks.visit_streaks_stream_job,
    "retail_basket_archive": basket_archive.archive_stream_job,
    "retail_hourly_revenue_stream": hourly_revenue.hourly_revenue_stream_job,
    "subscription_current_plan_upsert": current_plan.current_plan_upsert_job,
}
