"""Run reports against the stored warehouse and export them as files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from starmart.functions.money import total
from starmart.model.star import ORDER_FACTS
from starmart.operators.frames import union_all
from starmart.reports import standard
from starmart.reports.order_summary import summarize_facts
from starmart.runtime import materialize
from starmart.sources import Source
from starmart.storage.store import TableStore

INPUT_TABLES = (
    "dim_customer",
    "dim_staff",
    "dim_date",
    "staff_hierarchy",
    *ORDER_FACTS,
)
SUMMARY = "order_summary"


@dataclass(frozen=True)
class ReportSettings:
    """Parameters for one run. ``as_of`` is pinned so a run spanning midnight stays consistent."""

    as_of: date = field(default_factory=date.today)
    team: standard.TeamPeriod = field(default_factory=standard.TeamPeriod)


@dataclass(frozen=True)
class Report:
    """A report definition: its ``build`` function and the ``tables`` and ``settings`` it takes.

    The ``control`` column is summed into a control total so consumers can reconcile the output.
    """

    build: Callable[..., DataFrame]
    control: str
    tables: Sequence[str] = (SUMMARY,)
    settings: Sequence[str] = ()


STANDARD_REPORTS = {
    "report_revenue_totals": Report(standard.revenue_totals, "total_order_revenue"),
    "report_order_counts": Report(standard.order_counts, "total_pending_orders"),
    "report_staff_performance": Report(
        standard.staff_performance, "total_orders_handled"
    ),
    "report_on_time_shipments": Report(
        standard.on_time_shipments, "total_on_time_shipments"
    ),
    "report_orders_by_year": Report(
        standard.orders_by_year, "total_orders", (SUMMARY, "dim_date")
    ),
    "report_orders_by_quarter": Report(
        standard.orders_by_quarter, "total_orders", (SUMMARY, "dim_date")
    ),
    "report_delayed_by_zip": Report(
        standard.delayed_by_zip,
        "delayedShipmentsCount",
        (SUMMARY, "dim_customer", "dim_date"),
        ("as_of",),
    ),
    "report_team_sales": Report(
        standard.team_sales,
        "sales_amount",
        ("fact_order", "staff_hierarchy", "dim_staff", "dim_date"),
        ("team",),
    ),
}

REPORTS = STANDARD_REPORTS | {
    f"{name}_corrected": Report(build, STANDARD_REPORTS[name].control)
    for name, build in [
        ("report_revenue_totals", standard.revenue_totals_corrected),
        ("report_staff_performance", standard.staff_performance_corrected),
        ("report_on_time_shipments", standard.on_time_shipments_corrected),
    ]
}


def run_reports(
    warehouse: Source,
    output: TableStore,
    report_names: Sequence[str] = tuple(STANDARD_REPORTS),
    settings: ReportSettings | None = None,
) -> DataFrame:
    """Write each named report to its own directory, overwriting its previous output.

    The facts are aggregated to order grain once for all reports, which are published atomically.
    Returns each report's row count and control total, computed from the written files.
    """
    settings = settings or ReportSettings()
    reports = {name: REPORTS[name] for name in report_names}
    required_tables = [table for report in reports.values() for table in report.tables]
    tables = {
        table: warehouse.read(table) for table in set(required_tables) - {SUMMARY}
    }
    if SUMMARY in required_tables:
        summary = summarize_facts(*map(warehouse.read, ORDER_FACTS))
        tables[SUMMARY] = (
            materialize(summary) if required_tables.count(SUMMARY) > 1 else summary
        )

    def build_report(report: Report) -> DataFrame:
        parameters = {name: getattr(settings, name) for name in report.settings}
        return report.build(*[tables[name] for name in report.tables], **parameters)

    output.commit(
        *output.stage_all(
            {name: build_report(report) for name, report in reports.items()}
        )
    )
    return union_all(
        output.read(name).agg(
            lit(name).alias("report_name"),
            count("*").alias("row_count"),
            total(report.control).alias("control_total"),
        )
        for name, report in reports.items()
    )
