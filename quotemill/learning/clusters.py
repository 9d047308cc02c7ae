"""K-means clustering of securities by risk profile."""

from pyspark.sql import DataFrame

from quotemill.functions.text import double_fields, aliased_columns
from quotemill.operators import series
from quotemill.operators.kmeans import fit_centroids, nearest_centroid
from quotemill.session import materialize, create_small_df
from quotemill.sources.warehouse import Layer, Table

FEATURES = {"x": "volatility", "y": "max_drawdown"}
_SCALING_COLUMNS = [
    f"{feature}_{moment}"
    for feature in FEATURES.values()
    for moment in ("mean", "deviation")
]
CENTROIDS = Table(
    "risk_cluster_centres",
    {"cluster": "int", **double_fields(*FEATURES, *_SCALING_COLUMNS)},
)


def risk_profiles(closes: DataFrame, min_bars: int = 21) -> DataFrame:
    """Compute full-history log-return volatility and maximum drawdown for symbols with at least ``min_bars`` bars."""
    return (
        series.with_drawdown(series.with_daily_return(closes))
        .groupBy("symbol")
        .agg(
            *aliased_columns(
                bars="count(*)",
                volatility="stddev_samp(log_return)",
                max_drawdown="min(current_drawdown)",
            )
        )
        .filter(f"bars >= {min_bars:d}")
        .drop("bars")
    )


def fit_risk_clusters(
    closes: DataFrame, layer: Layer, num_clusters: int = 4
) -> DataFrame:
    """Assign symbols to clusters numbered by ascending volatility, and save the centroids and scaling to ``layer``."""
    profiles = materialize(risk_profiles(closes), "risk-profiles")
    moments = {}
    for feature in FEATURES.values():
        moments[f"{feature}_mean"] = f"avg({feature})"
        moments[f"{feature}_deviation"] = (
            f"if(min({feature}) = max({feature}), 0, stddev_pop({feature}))"
        )
    scaling = profiles.agg(*aliased_columns(**moments)).first()
    if scaling.volatility_mean is None:
        layer.save(CENTROIDS, create_small_df(layer.spark, [], CENTROIDS.schema))
        return profiles.selectExpr("*", "0 AS cluster")

    def standardise(feature: str) -> str:
        mean = scaling[f"{feature}_mean"]
        stddev = scaling[f"{feature}_deviation"]
        return f"({feature} - ({mean!r}D)) / {stddev!r}D" if stddev else "0D"

    points = profiles.selectExpr(
        "*",
        *(f"{standardise(feature)} AS {axis}" for axis, feature in FEATURES.items()),
    )
    centroids = fit_centroids(points, num_clusters)
    centroid_rows = [
        (cluster_id, *centroid, *scaling)
        for cluster_id, centroid in enumerate(centroids)
    ]
    layer.save(CENTROIDS, create_small_df(layer.spark, centroid_rows, CENTROIDS.schema))
    return points.selectExpr(
        *profiles.columns, f"{nearest_centroid(centroids)} AS cluster"
    )
