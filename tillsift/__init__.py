"""Find orders whose payment was declined even though the fraud check classified it as legitimate."""

from tillsift.jobs.report_job import run_report_job
from tillsift.jobs.settings import ReportSettings
from tillsift.plans.reporting.report import build_report
from tillsift.sources.feeds import read_orders, read_payments

__all__ = [
    "ReportSettings",
    "build_report",
    "read_orders",
    "read_payments",
    "run_report_job",
]
