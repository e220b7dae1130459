"""Answer analysts' free-form questions with SQL over the warehouse.

SQL is drafted from the table descriptions by a person or a language model and is treated as
untrusted: a draft runs only if it is a single query that reads only the exposed tables. This
validation is not a sandbox, so the session should also have no read access to other data.
"""

import re
import threading
from collections.abc import Callable, Sequence
from functools import partial
from itertools import batched

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.operators.joins import union_by_name
from hoopmart.plans import corrections, rosters
from hoopmart.plans.daily import load_star
from hoopmart.sources.feeds import Feeds
from hoopmart.streaming import loads, monitors
from hoopmart.warehouse import star
from hoopmart.warehouse.store import Warehouse
from hoopmart.warehouse.table import Table
from hoopmart.workspace import materialize, run_concurrently

# "How does each player score at home and away?"
HOME_AND_AWAY_SCORING_SQL = """
SELECT p.player_id,
       concat_ws(' ', p.player_first_name, p.player_last_name) AS full_name,
       t.full_name AS team_name,
       b.games, b.total_points, b.home_average, b.away_average
FROM (
    SELECT player_id, count(*) AS games, CAST(sum(pts) AS bigint) AS total_points,
           avg(pts) FILTER (WHERE homeoraway = 'Home') AS home_average,
           avg(pts) FILTER (WHERE homeoraway = 'Away') AS away_average
    FROM star_box_scores
    WHERE played = 1
    GROUP BY player_id
) b
JOIN star_players p ON p.player_id = b.player_id
JOIN star_teams t ON t.team_id = p.team_id
"""

# The star schema, plus the outputs of the streaming, roster and correction jobs, if they are run.
_EXPOSED_TABLES = (
    *star.TABLES,
    *(rosters.CURRENT_PLAYERS, rosters.HISTORY, corrections.CORRECTED_LINES),
    *(loads.GAMES, loads.PLAYER_TOTALS, loads.LOCATION_TOTALS),
    *(monitors.SCOREBOARD, monitors.LANDING_WINDOWS, monitors.READINESS),
)
VIEWS = {f"{table.layer}_{table.name}": table for table in _EXPOSED_TABLES}

QUESTIONS_SCHEMA = "question_id bigint, question string, drafts array<string>"
ANSWERS = Table(
    "questions",
    "answers",
    "The rows of each queued question's answer as JSON, or one row that says why it has none",
    "question_id bigint, status string, drafts_tried int, answer_row string",
    key=("question_id",),
)
_MAX_CONCURRENT_QUESTIONS = 4

# SQLSTATE classes for runtime errors caused by the query's own logic: a subquery returning too
# many rows, an invalid value, a duplicate map key, and an explicitly raised error.
_DATA_ERROR_SQLSTATE_CLASSES = ("21", "22", "23", "P0")

# Takes the question, the table descriptions and the previous draft's error (or None). Returns SQL,
# or None if the tables cannot answer the question.
Drafter = Callable[[str, str, str | None], str | None]

# Matches functions that call arbitrary JVM code, the IDENTIFIER clause (dynamic names), and
# variables that Spark substitutes from its configuration and the environment before parsing.
_FORBIDDEN_SQL_PATTERN = re.compile(
    r"(?i)\b(reflect|try_reflect|java_method|identifier)\b|\$\{"
)

# Matches a semicolon followed only by whitespace and comments. A semicolon inside a literal does
# not match, because a quote follows it.
_TRAILING_SEMICOLON_PATTERN = re.compile(r""";(\s|--[^\n'"`]*+|/\*[^*'"`]*+\*/)*\Z""")

# Matches a table reference in Spark's printed parse tree.
_TABLE_NODE_PATTERN = re.compile(r"'UnresolvedRelation \[(.*?)\], \[", re.DOTALL)

# TRANSFORM runs an external program; a named WINDOW's subqueries are omitted from the printed tree.
_FORBIDDEN_NODES = {
    "ScriptTransformation": "TRANSFORM",
    "WithWindowDefinition": "a named WINDOW",
}

# Runners in a session share view names, so register the views and resolve a draft under one lock.
_VIEW_NAMES_LOCK = threading.Lock()


class RejectedDraft(ValueError):
    """The drafted SQL is disallowed or failed to run; the message tells the drafter why."""


def describe_tables() -> str:
    """Describe each view's purpose, columns, key and foreign keys as text for a drafter."""
    lines = []
    for view, table in VIEWS.items():
        lines.append(f"{view}: {table.purpose}. Key: {', '.join(table.key)}.")
        for column, dtype in table.types.items():
            parent = table.references.get(column)
            lines.append(
                f"  {column} {dtype}" + (f" -> star_{parent.name}" if parent else "")
            )
    return "\n".join(lines)


class QuestionDesk:
    """Exposes tables as ``<layer>_<table>`` views, and validates and runs SQL against them."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark

    def expose(self, tables: Sequence[Table] = _EXPOSED_TABLES) -> None:
        """Create or replace a temporary view over each table's current contents."""
        for table in tables:
            self.warehouse.read(table).createOrReplaceTempView(
                f"{table.layer}_{table.name}"
            )

    def check(self, sql: str) -> list[Table]:
        """Validate a draft and return the tables it reads, without resolving or opening them."""
        if forbidden_match := _FORBIDDEN_SQL_PATTERN.search(sql):
            raise RejectedDraft(f"{forbidden_match.group()} may not be used")
        try:
            parser = self.spark._jsparkSession.sessionState().sqlParser()
            parse_tree = parser.parseQuery(
                _TRAILING_SEMICOLON_PATTERN.sub("", sql)
            ).treeString()
        except AnalysisException as error:
            raise RejectedDraft(f"not a single query: {error.getMessage()}") from error
        for node, clause in _FORBIDDEN_NODES.items():
            if node in parse_tree:
                raise RejectedDraft(f"{clause} may not be used")
        table_names = {name.lower() for name in _TABLE_NODE_PATTERN.findall(parse_tree)}
        for name in table_names.difference(VIEWS):
            # Any other name must be a CTE defined in the draft's own WITH clause.
            if not re.fullmatch(
                r"\w+", name, re.ASCII
            ) or self.spark.catalog.tableExists(name):
                raise RejectedDraft(f"[{name}] is not one of {', '.join(VIEWS)}")
        return [table for view, table in VIEWS.items() if view in table_names]

    def run(self, sql: str) -> DataFrame:
        """Return the draft's lazy result, or raise :class:`RejectedDraft` if it is invalid."""
        tables = self.check(sql)
        try:
            with _VIEW_NAMES_LOCK:
                self.expose(tables)
                return self.spark.sql(_TRAILING_SEMICOLON_PATTERN.sub("", sql))
        except AnalysisException as error:
            raise RejectedDraft(error.getMessage()) from error

    def execute(self, sql: str) -> DataFrame:
        """Materialize the full result to shared storage, surfacing any data-dependent errors."""
        result = self.run(sql)
        # Parquet disallows duplicate column names and the void type, and has no order across files.
        aliases = [f"c{index}" for index in range(len(result.columns))]
        indexed = result.toDF(*aliases).withColumn(
            "place", F.monotonically_increasing_id()
        )
        void_casts = {
            c: F.col(c).cast("string") for c, dtype in indexed.dtypes if dtype == "void"
        }
        try:
            materialized = materialize(indexed.withColumns(void_casts), "answer")
        except PySparkException as error:
            if (
                isinstance(error, AnalysisException)
                or str(error.getSqlState())[:2] in _DATA_ERROR_SQLSTATE_CLASSES
            ):
                raise RejectedDraft(error.getMessage()) from error
            raise
        if re.search(r"(?i)\border\b", sql):
            materialized = materialized.orderBy("place")
        return materialized.select(aliases).toDF(*result.columns)

    def answer(
        self, question: str, drafter: Drafter, max_attempts: int = 5
    ) -> DataFrame:
        """Request drafts until one succeeds; stop early if the same error occurs twice in a row."""
        last_error = None
        for _ in range(max_attempts):
            sql = drafter(question, describe_tables(), last_error)
            if sql is None:
                raise RejectedDraft("the question is not about these tables")
            try:
                return self.execute(sql)
            except RejectedDraft as error:
                if str(error) == last_error:
                    raise
                last_error = str(error)
        raise RejectedDraft(f"no usable draft in {max_attempts} attempts: {last_error}")


def answer_analyst_question(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    sql: str = HOME_AND_AWAY_SCORING_SQL,
) -> DataFrame:
    """Validate the drafted SQL, refresh the star schema tables it reads, and execute it."""
    runner = QuestionDesk(Warehouse(spark, root))
    tables = [table for table in runner.check(sql) if table in star.TABLES]
    load_star(Feeds(spark, folder), runner.warehouse, tables=tables)
    return runner.execute(sql)


def answer_question_queue(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load the star schema and answer each of ``analyst_questions`` with its first working draft.

    ``status`` is "answered", "failed", or "unrelated" for a question without drafts.
    """
    feeds = Feeds(spark, folder)
    runner = QuestionDesk(Warehouse(spark, root))
    load_star(feeds, runner.warehouse)
    queue = feeds.read("analyst_questions", QUESTIONS_SCHEMA).toLocalIterator()
    answers = [ANSWERS.empty(spark)]
    for batch in batched(queue, _MAX_CONCURRENT_QUESTIONS):
        answers += run_concurrently(
            spark,
            *(partial(_process_question, runner, *question) for question in batch),
        )
    return union_by_name(answers)


def _process_question(
    desk: QuestionDesk, question_id: int, question: str, drafts: list[str | None] | None
) -> DataFrame:
    nonblank_drafts = [draft for draft in drafts or [] if draft and not draft.isspace()]
    pending_drafts = nonblank_drafts[::-1]
    rows = desk.spark.range(1).select()
    status = "answered"
    try:
        answer = desk.answer(
            question, lambda *_: pending_drafts.pop() if pending_drafts else None
        )
        if not answer.isEmpty():
            rows = answer.select(F.to_json(F.struct("*")).alias("answer_row"))
    except RejectedDraft:
        status = "failed" if nonblank_drafts else "unrelated"
    outcome = question_id, status, len(nonblank_drafts) - len(pending_drafts)
    return rows.withColumns(dict(zip(ANSWERS.columns, map(F.lit, outcome))))
