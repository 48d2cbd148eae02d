"""Dashboard datasets, formatted as the JSON documents that the dashboard page reads.

Each function pre-aggregates the facts once for all its documents, except the monthly trends, and returns one builder
per document so that they can be planned and written concurrently.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.reports import audits, dashboard
from closebell.reports.dashboard import Year
from closebell.reports.star import preaggregate_by_quarter
from closebell.sources.documents import (
    to_list_document,
    to_record_document,
    combine_documents,
    to_series_document,
)
from closebell.sources.warehouse import Warehouse

type Builders = dict[str, Callable[[], DataFrame]]


def charts(wh: Warehouse, as_of: date) -> Builders:
    """Return builders for the five chart series and the sector list, each as ordered labels and values."""
    return _get_chart_builders(
        wh, preaggregate_by_quarter(wh, dashboard.QUARTERLY_MEASURES), as_of
    ) | {
        "sector-list": lambda: to_series_document(
            dashboard.sector_list(wh), ["sector_name"], "sector_name", None
        )
    }


def insights(
    wh: Warehouse, start: Year = None, end: Year = None, sector: str | None = None
) -> Builders:
    """Return a builder for one document containing the four executive insights as ordered lists."""
    return {
        "insights": lambda: _build_insights(
            preaggregate_by_quarter(wh, dashboard.QUARTERLY_MEASURES),
            start,
            end,
            sector,
        )
    }


def get_dataset_builders(
    wh: Warehouse,
    as_of: date,
    start: Year = None,
    end: Year = None,
    sector: str | None = None,
) -> Builders:
    """Return builders for all datasets derived from table rows. The filters apply to the drill-down and insights."""
    quarterly_wh = preaggregate_by_quarter(
        wh, (*dashboard.QUARTERLY_MEASURES, *audits.QUALITY_COUNTERS.values())
    )

    def build_scatter() -> DataFrame:
        return _build_ranking(
            dashboard.sector_risk_return(quarterly_wh).toDF(
                "sector", "return", "volatility"
            ),
            "volatility",
        )

    def build_breakdown(report: DataFrame) -> DataFrame:
        return _build_ranking(
            report.withColumnRenamed("total_vol_b", "volume_b"), "avg_return"
        )

    return _get_chart_builders(wh, quarterly_wh, as_of) | {
        "kpis": lambda: to_record_document(dashboard.kpis(quarterly_wh, as_of)),
        "risk-return": build_scatter,
        "price-trend-filtered": lambda: _build_trend_chart(
            dashboard.price_trend_filtered(wh, start, end, sector)
        ),
        "exchange-breakdown": lambda: build_breakdown(
            dashboard.exchange_breakdown(quarterly_wh)
        ),
        "cap-tier-breakdown": lambda: build_breakdown(
            dashboard.cap_tier_breakdown(quarterly_wh)
        ),
        "sector-list": lambda: to_list_document(
            dashboard.sector_list(wh), ["sector_name"], "sector_name"
        ),
        "quality": lambda: to_record_document(audits.quality_summary(quarterly_wh)),
        "insights": lambda: _build_insights(quarterly_wh, start, end, sector),
    }


def _get_chart_builders(
    wh: Warehouse, quarterly_wh: Warehouse, as_of: date
) -> Builders:
    return {
        "price-trend": lambda: _build_trend_chart(
            dashboard.price_trend(wh, as_of).dropna()
        ),
        "top-stocks": lambda: _build_bar_chart(
            dashboard.top_stocks(quarterly_wh), "symbol", "total_return"
        ),
        "sector-return": lambda: _build_bar_chart(
            dashboard.sector_return(quarterly_wh), "sector_name", "avg_return"
        ),
        "sector-volatility": lambda: _build_bar_chart(
            dashboard.sector_volatility(quarterly_wh), "sector_name", "volatility"
        ),
        "volume": lambda: _build_bar_chart(
            dashboard.top_volume_stocks(quarterly_wh), "symbol", "total_vol_billions"
        ),
    }


def _build_insights(
    wh: Warehouse, start: Year, end: Year, sector: str | None
) -> DataFrame:
    top_stocks = dashboard.insight_top_stocks(wh, sector)
    sort_order = [F.desc_nulls_first("total_return"), "symbol", "stock_key"]
    return combine_documents(
        {
            "top_stocks": to_list_document(
                top_stocks,
                sort_order,
                "struct(symbol, company_name, sector, total_return)",
            ),
            "sector_perf": _build_ranking(
                dashboard.insight_sector_ranking(wh, start, end, sector), "avg_return"
            ),
            "tier_perf": _build_ranking(
                dashboard.insight_tier_sharpe(wh, start, end, sector), "sharpe_proxy"
            ),
            "year_trend": to_list_document(
                dashboard.insight_year_trend(wh, start, end, sector), ["year", "sector"]
            ),
        }
    )


def _build_trend_chart(report: DataFrame) -> DataFrame:
    return to_series_document(report, ["month"], "month", "avg_close")


def _build_bar_chart(report: DataFrame, label_col: str, value_col: str) -> DataFrame:
    return to_series_document(
        report, [F.desc_nulls_first(value_col), label_col], label_col, value_col
    )


def _build_ranking(report: DataFrame, value_col: str) -> DataFrame:
    return to_list_document(report, [F.desc_nulls_first(value_col), report.columns[0]])
