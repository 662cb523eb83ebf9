"""Exports the datasets for the five standard charts."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from review_trust.operators import reports
from review_trust.sources.stores import TableStore, replace_together

# Report name -> (item label column, SQL map expression from series name to value).
_REPORT_LAYOUTS = {
    "top_categories": ("product_category", "map('review_count', review_count)"),
    "rating_distribution": (
        "star_rating",
        "map('review_count', review_count, 'percentage', percentage)",
    ),
    "trust_score_histograms": ("bin", "map(score_kind, review_count)"),
    "top_trusted_categories": (
        "product_category",
        "map('avg_product_score', avg_product_score, 'avg_company_score', avg_company_score)",
    ),
    "stage_row_counts": ("stage", "map('row_count', row_count)"),
}


def export_reports(
    reviews: DataFrame,
    cells: DataFrame,
    stage_counts: DataFrame,
    store: TableStore,
    top_by_volume: int = reports.TOP_BY_VOLUME,
    top_by_trust: int = reports.TOP_BY_TRUST,
) -> dict[str, DataFrame]:
    """Overwrite each report's dataset and return the stored datasets, keyed by report name.

    `cells` is the `TrustScores.cells` of the clean `reviews`, with `product_category` in `detail`.
    """
    datasets = {
        "top_categories": reports.get_top_categories_by_volume(
            cells, top_by_volume, weight="review_count"
        ),
        "rating_distribution": reports.compute_rating_distribution(reviews),
        "trust_score_histograms": reports.compute_score_histograms(cells),
        "top_trusted_categories": reports.get_top_categories_by_trust(
            cells, top_by_trust
        ),
        "stage_row_counts": stage_counts,
    }
    return replace_together(store, datasets)


def build_chart_data(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Union all reports in long format for charting: `report`, `series`, `item` and `figure`."""

    def unpivot_report(name: str, df: DataFrame) -> DataFrame:
        item_column, series_map_expr = _REPORT_LAYOUTS[name]
        return df.selectExpr(item_column, f"explode({series_map_expr})").selectExpr(
            f"'{name}' AS report",
            "key AS series",
            f"string({item_column}) AS item",
            "double(value) AS figure",
        )

    return reduce(
        DataFrame.unionByName, (unpivot_report(*entry) for entry in datasets.items())
    )
