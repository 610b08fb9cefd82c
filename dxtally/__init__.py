"""Frequency and share reports over coded encounter records, on Spark.

Read service extracts with differing layouts, keep the rows each service
counts, count them by diagnosis code, classify the codes against a
catalogue, and produce ranked tables of category totals and percentage
shares, for one service or all of them in one job.

The main entry points::

    from dxtally import build_session, category_report, service_profile
    from dxtally.plans import service_jobs, hospital_jobs
"""

from dxtally.plans.reports import category_report
from dxtally.profiles import SERVICES, service_profile
from dxtally.session import build_session

__all__ = ["SERVICES", "build_session", "category_report", "service_profile"]
__version__ = "0.1.0"
