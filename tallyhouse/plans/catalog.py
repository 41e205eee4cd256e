"""Registry of the jobs and reports that can be launched by name."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.customers import identity, journeys, profiles
from tallyhouse.plans.customers import windows as customer_windows
from tallyhouse.plans.dimensions import history, lookups, schema_changes, sync
from tallyhouse.plans.intake import (
    delays,
    gaps,
    mirror,
    redelivery,
    routing,
    validation,
)
from tallyhouse.plans.learning import (
    browse_rank,
    cancellation,
    recommendations,
    segments,
)
from tallyhouse.plans.logs import flatten, new_visitors, page_readers, split
from tallyhouse.plans.sales import changelog, ticker
from tallyhouse.plans.sales import reports as sales_reports
from tallyhouse.plans.sales import windows as sales_windows
from tallyhouse.plans.search import attribution, frequent, keywords
from tallyhouse.plans.trade import (
    carts,
    early_lines,
    order_lines,
    orders,
    refunds,
    settlements,
)
from tallyhouse.plans.trade import reports as trade_reports
from tallyhouse.plans.trade import windows as trade_windows
from tallyhouse.plans.traffic import bounces, lateness, quality, reach, trending, visits
from tallyhouse.plans.traffic import windows as traffic_windows
from tallyhouse.streaming.job import Job
from tallyhouse.streaming.launcher import (
    launch,
    count_output_rows,
    stop,
    with_dependencies,
)
from tallyhouse.warehouse import Warehouse

JOBS: dict[str, type[Job]] = {
    job.name: job
    for job in (
        validation.LogValidation,
        validation.ChangeValidation,
        redelivery.RedeliveryDedupe,
        mirror.TableMirror,
        routing.RoutedFacts,
        routing.RoutingOnArrival,
        sync.DimensionSync,
        history.ProductHistory,
        lookups.RefreshedProductLookup,
        split.LogSplit,
        new_visitors.PageViewFacts,
        new_visitors.NewVisitorAudit,
        bounces.Bounces,
        carts.CartAdds,
        order_lines.OrderLines,
        settlements.CancelledLines,
        settlements.PaidLines,
        refunds.RefundClaims,
        refunds.RefundPayouts,
        refunds.SettledRefunds,
        orders.OrderLifecycle,
        orders.UnpaidOrderAlerts,
        early_lines.LineActivityChangelog,
        early_lines.LinesWithBuyers,
        changelog.CurrentLines,
        changelog.AppendedVersions,
        changelog.LineDeltas,
        changelog.LineRetractions,
        traffic_windows.TrafficWindows,
        traffic_windows.HomeDetailWindows,
        lateness.LateViewWindows,
        lateness.IdleSafeWindows,
        reach.VisitorSketches,
        trending.TrendingProducts,
        keywords.KeywordWindows,
        frequent.FrequentPhrases,
        customer_windows.LoginWindows,
        customer_windows.RegistrationWindows,
        customer_windows.CartUserWindows,
        customer_windows.PayingUserWindows,
        profiles.CustomerProfiles,
        sales_windows.ProductSalesWindows,
        sales_windows.ProvinceSalesWindows,
        ticker.SalesTicker,
        trade_windows.OrderLineWindows,
        trade_windows.OrderLineProvinceWindows,
        trade_windows.RefundWindows,
    )
}
DEFAULT_JOBS = (sync.DimensionSync.name, split.LogSplit.name)

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    report.__name__: report
    for report in (
        routing.config_effective,
        validation.rejected_message_report,
        gaps.cdc_gap_audit,
        delays.arrival_delay_quantiles,
        delays.join_retention_misses,
        schema_changes.dim_schema_changes,
        lookups.sku_dimension_chain,
        lookups.store_query_camel,
        flatten.log_display_flatten,
        flatten.log_action_flatten,
        visits.visit_sessions,
        visits.channel_traffic_quality,
        visits.page_transitions,
        quality.app_version_health,
        quality.page_duration_quantiles,
        quality.display_click_rate,
        keywords.keyword_tokens,
        keywords.search_lexicon,
        keywords.keyword_smart_segments,
        attribution.search_order_attribution,
        settlements.payment_callback_updates,
        trade_reports.daily_trade_summary,
        trade_reports.trademark_refund_rate,
        trade_reports.order_amount_reconciliation,
        trade_reports.coupon_funnel,
        sales_reports.category_sales_rollup,
        sales_reports.top_skus_per_category,
        sales_reports.trademark_repurchase_rate,
        sales_reports.promotion_subsidy_rate,
        sales_reports.sku_basket_pairs,
        journeys.conversion_funnel,
        journeys.user_retention_cohorts,
        journeys.sku_engagement,
        identity.device_user_identity,
        browse_rank.sku_browse_rank,
        cancellation.order_cancel_model,
        recommendations.sku_recommendations,
        segments.buyer_segments,
    )
}


def resolve_jobs(
    warehouse: Warehouse,
    job_names: Sequence[str],
    parameters: Mapping[str, Mapping[str, object]] | None = None,
) -> list[Job]:
    """Build the named jobs and their dependencies, upstream first. ``parameters`` maps job names to arguments.

    If several jobs consume page views, the log is parsed once and shared between them.
    """
    parameters = parameters or {}
    if unknown_names := sorted({*job_names, *parameters} - JOBS.keys()):
        raise ValueError(f"unknown jobs {unknown_names}; choose from {sorted(JOBS)}")
    required_jobs = with_dependencies(JOBS[name](warehouse) for name in job_names)
    if (
        sum(
            isinstance(job, page_readers.PageViewReader | new_visitors.PageViewFacts)
            for job in required_jobs
        )
        > 1
    ):
        warehouse = warehouse.with_settings(shared_page_views=True)

    def build_job(name: str) -> Job:
        return JOBS[name](warehouse, **parameters.get(name, {}))

    return [build_job(job.name) for job in with_dependencies(map(build_job, job_names))]


def warehouse_launch(
    spark: SparkSession, data_dir: str, job_names: Sequence[str] = DEFAULT_JOBS
) -> DataFrame:
    """Run the named jobs concurrently in live mode until all input is processed, and return output row counts.

    The jobs are launched twice, as a supervisor would do periodically; the second launch is a no-op.
    """
    jobs = resolve_jobs(
        Warehouse.scratch(spark, data_dir, live=True, trigger_seconds=0), job_names
    )
    active_queries = launch(jobs)
    try:
        active_queries |= launch(jobs)
        for query in active_queries.values():
            query.processAllAvailable()
    finally:
        stop(active_queries.values())
    return count_output_rows(jobs)
