"""Feed delivery checks: arrival delays and failed shot-chart requests."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopmart.operators.joins import union_by_name
from hoopmart.plans import entities
from hoopmart.sources.feeds import Feeds
from hoopmart.sources.records import is_failed_shot_document
from hoopmart.sources.schemas import GAME_ID_COLUMNS
from hoopmart.warehouse.store import Warehouse
from hoopmart.warehouse.table import Table
from hoopmart.workspace import materialize

FAILED_SHOT_REQUESTS = Table(
    "quarantine",
    "shot_documents",
    "The shot-chart requests that came back without headers or data",
    """seq bigint, landed_at timestamp_ntz, request_game_id string, request_player_id string,
    request_team_id string""",
    key=("seq",),
)


def compute_arrival_delays(deliveries: DataFrame, game_dates: DataFrame) -> DataFrame:
    """Count games per ``feed`` by the number of days from game date to first arrival."""
    first_arrivals = deliveries.groupBy("feed", "game_id").agg(
        F.min("landed_at").alias("landed_at")
    )
    delay_counts = (
        first_arrivals.join(game_dates, "game_id")
        .groupBy(
            "feed", F.datediff(F.to_date("landed_at"), "game_date").alias("days_late")
        )
        .agg(F.count("*").alias("games"))
    )
    # Each feed's window partition holds only one row per distinct delay.
    feed_window = Window.partitionBy("feed")
    games_sum = F.sum("games")
    cumulative_share = games_sum.over(
        feed_window.orderBy("days_late")
    ) / games_sum.over(feed_window)
    return delay_counts.withColumn("share_by_then", cumulative_share)


def feed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Report each feed's arrival delays, which determine the lookback window that loads need."""
    feeds = Feeds(spark, folder)
    deliveries = union_by_name(
        feeds.read(feed).selectExpr(
            f"'{feed}' AS feed", f"{id_column} AS game_id", "landed_at"
        )
        for feed, id_column in GAME_ID_COLUMNS.items()
    )
    return compute_arrival_delays(deliveries, entities.game_dates(feeds))


def summarise_shot_documents(shot_chart: DataFrame) -> DataFrame:
    """Return one row per distinct delivery, with its request, ``skipped`` flag and row counts."""
    ragged_rows_expr = (
        "filter(data, cells -> NOT array_size(cells) <=> array_size(headers))"
    )
    return (
        shot_chart.withColumn("skipped", is_failed_shot_document())
        .selectExpr(
            *FAILED_SHOT_REQUESTS.columns,
            "skipped",
            "IF(skipped, 0, array_size(data)) AS data_rows",
            f"IF(skipped, 0, array_size({ragged_rows_expr})) AS ragged_rows",
        )
        .distinct()
    )


def audit_by_game(summaries: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`summarise_shot_documents` by game.

    Also counts the players whose documents were all skipped.
    """
    aggregations = {
        "documents": F.count("*"),
        "skipped": F.count_if("skipped"),
        "empty": F.expr("count_if(NOT skipped AND data_rows = 0)"),
        "data_rows": F.sum("data_rows"),
        "ragged_rows": F.sum("ragged_rows"),
    }
    unanswered_count = F.expr(
        "count_if(request_player_id IS NOT NULL AND skipped = documents)"
    )
    return (
        summaries.groupBy("request_game_id", "request_player_id")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .groupBy("request_game_id")
        .agg(
            *(F.sum(name).alias(name) for name in aggregations),
            unanswered_count.alias("unanswered_players"),
        )
    )


def shot_document_audit(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Quarantine the failed shot requests and return shot document counts per game."""
    documents = Feeds(spark, folder).read("shot_chart")
    summaries = materialize(summarise_shot_documents(documents), "shot-documents")
    Warehouse(spark, root).append_new(FAILED_SHOT_REQUESTS, summaries.filter("skipped"))
    return audit_by_game(summaries)
