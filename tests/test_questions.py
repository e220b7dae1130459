"""Tests that draft SQL runs only if it is a single query against the star schema."""

import pytest

from hoopmart.plans import questions
from hoopmart.plans.questions import QuestionDesk, RejectedDraft, describe_tables
from hoopmart.warehouse import star
from tests.support.compare import to_sorted_rows

# The malicious statements are synthetic.
REJECTED_STATEMENTS = [
    "DROP VIEW star_games",
    "SET spark.sql.ansi.enabled = false",
    "SELECT 1; SELECT 2",
    "WITH g AS (SELECT 1) INSERT INTO star_games SELECT * FROM g",
    "INSERT OVERWRITE DIRECTORY 'nowhere' USING csv SELECT * FROM star_games",
    "SELECT * FROM payroll",
    "SELECT (SELECT max(id) FROM `PayRoll`) FROM star_games",
    "WITH p AS (SELECT * FROM payroll) SELECT * FROM p",
    "SELECT * FROM payroll, (WITH payroll AS (SELECT 1) SELECT * FROM payroll)",
    "SELECT * FROM text.`/no/such/file`",
    "SELECT * FROM IDENTIFIER('pay' || 'roll')",
    "SELECT `Reflect`('java.lang.System', 'lineSeparator')",
    "SELECT TRANSFORM(game_id) USING 'cat' FROM star_games",
    "SELECT '${spark.app.name}'",
    "SELECT refl${nothing}ect('java.lang.System', 'lineSeparator')",
    "SELECT rank() OVER w FROM star_games WINDOW w AS (ORDER BY (SELECT max(id) FROM payroll))",
    "FROM star_games |> SELECT rank() OVER w WINDOW w AS (ORDER BY (SELECT max(id) FROM payroll))",
    "SELECT dunks FROM star_games",
    "SELECT * FROM star_dunks",
]


@pytest.fixture
def desk(spark, hostile_star):
    spark.range(1).createOrReplaceTempView("payroll")
    yield QuestionDesk(hostile_star)
    spark.catalog.dropTempView("payroll")


@pytest.mark.parametrize("sql", REJECTED_STATEMENTS)
def test_unsafe_or_invalid_draft_is_rejected(desk, sql):
    with pytest.raises(RejectedDraft):
        desk.run(sql)


def test_draft_can_define_ctes(desk, hostile_star):
    sql = "WITH played AS (SELECT * FROM Star_Games) SELECT count(*) FROM played"
    assert desk.check(sql) == [star.GAMES]
    assert desk.run(sql).first()[0] == hostile_star.read(star.GAMES).count()


def test_drafter_receives_table_schemas_and_previous_error(desk):
    errors = []

    def draft_sql(question, tables, error):
        assert (
            tables == describe_tables()
            and "home_team_id string -> star_teams" in tables
        )
        errors.append(error)
        return f"SELECT {'game_id' if error else 'gameid'} FROM star_games"

    assert desk.answer("Which games were played?", draft_sql).columns == ["game_id"]
    assert errors[0] is None and "gameid" in errors[1]


def test_divide_by_zero_error_triggers_retry(desk, hostile_star):
    errors = []

    def draft_sql(question, tables, error):
        errors.append(error)
        return f"SELECT {'try_divide(pts, fga)' if error else 'pts / fga'} FROM star_box_scores"

    result_df = desk.answer("How many points does a shot bring?", draft_sql)
    assert result_df.count() == hostile_star.read(star.BOX_SCORES).count()
    assert len(errors) == 2 and "DIVIDE_BY_ZERO" in errors[1]


def test_materialized_result_preserves_column_names_and_row_order(desk):
    sql = "SELECT game_id, NULL, game_id FROM star_games ORDER BY 1 DESC;"
    assert desk.execute(sql).columns == ["game_id", "NULL", "game_id"]
    assert desk.execute(sql).collect() == desk.run(sql).collect()


def test_processes_all_queued_questions(spark, land):
    valid_sql = "SELECT explode(array(1, 2)) AS n"
    invalid_sql = "SELECT dunks FROM star_games"
    draft_lists = [
        [valid_sql, invalid_sql],
        [None, " ", invalid_sql, valid_sql],
        [invalid_sql, invalid_sql, valid_sql],
        None,
        ["TABLE star_games"],
    ]
    queue = [(i, "Made up?", drafts) for i, drafts in enumerate(draft_lists)]
    feeds = land()
    feeds.land(
        "analyst_questions", spark.createDataFrame(queue, questions.QUESTIONS_SCHEMA)
    )
    assert to_sorted_rows(questions.answer_question_queue(spark, feeds.folder)) == [
        (0, "answered", 1, '{"n":1}'),
        (0, "answered", 1, '{"n":2}'),
        (1, "answered", 2, '{"n":1}'),
        (1, "answered", 2, '{"n":2}'),
        (2, "failed", 2, None),
        (3, "unrelated", 0, None),
        (4, "answered", 1, None),
    ]


def test_repeated_error_stops_retries(desk):
    drafts = iter(["SELECT dunks FROM star_games"] * 2)
    with pytest.raises(RejectedDraft, match="dunks"):
        desk.answer("Who dunks most?", lambda *_: next(drafts))


def test_unrelated_question_is_rejected(desk):
    with pytest.raises(RejectedDraft, match="not about these tables"):
        desk.answer("Will it rain?", lambda *_: None)
