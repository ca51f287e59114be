"""Full-year sales estimates from incomplete monthly deliveries, on Apache Spark."""

import sys

from pyspark import cloudpickle

from fullyear.operators.estimates import annual_estimates, estimate
from fullyear.operators.lines import period_sales
from fullyear.operators.panel import build_panel
from fullyear.operators.profile import seasonal_profile
from fullyear.session import build_session
from fullyear.settings import Settings
from fullyear.sources.catalog_file import scan_catalog
from fullyear.sources.published import PublishedTable
from fullyear.sources.sales_files import scan_sales
from fullyear.sources.tables import StoredTable

__all__ = [
    "PublishedTable",
    "Settings",
    "StoredTable",
    "annual_estimates",
    "build_panel",
    "build_session",
    "estimate",
    "period_sales",
    "scan_catalog",
    "scan_sales",
    "seasonal_profile",
]

# Pickle the few executor-side helpers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
