"""Parse raw responses from the live box-score service, which may contain arbitrary content."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.labels import AWAY, HOME

# Numeric fields are declared as variants to distinguish 7 from "7" and 7.5, and so that a
# type mismatch affects only that field.
_STAT_FIELDS = ("points", "fieldGoalsMade", "fieldGoalsAttempted")
_TEAM_SCHEMA = f"""struct<players: array<struct<personId: string, played: variant,
    statistics: struct<{", ".join(f"{name}: variant" for name in _STAT_FIELDS)}>>>>"""
BODY_SCHEMA = (
    f"struct<period: variant, homeTeam: {_TEAM_SCHEMA}, awayTeam: {_TEAM_SCHEMA}>"
)

ERROR_STATUSES = ("no_body", "malformed")
SIDES = ("home", "away")


def parse_polls(polls: DataFrame) -> DataFrame:
    """Parse each poll into ``status``, ``period`` and the ``home`` and ``away`` player arrays.

    The status is "no_body", "malformed" (not one complete JSON object), "no_players" or "ok".
    The arrays are null for the first two; otherwise a missing array becomes empty.
    """
    body = F.col("body")
    variant = F.try_variant_get(F.try_parse_json(body), "$", BODY_SCHEMA)
    document = F.coalesce(variant, _parse_with_duplicate_keys(body))
    parsed = polls.withColumn("document", F.when(_is_single_json_value(body), document))
    with_entries = parsed.withColumns(
        {"home": _entries("homeTeam"), "away": _entries("awayTeam")}
    )
    status = (
        F.when(body.isNull(), "no_body")
        .when(F.col("document").isNull(), "malformed")
        .when(F.size("home") + F.size("away") == 0, "no_players")
        .otherwise("ok")
    )
    period = F.expr(_variant_to_integer_expr("document.period", "int"))
    return with_entries.select(
        "seq", "game_id", status.alias("status"), period.alias("period"), "home", "away"
    )


def explode_player_entries(parsed: DataFrame) -> DataFrame:
    """Explode the output of :func:`parse_polls` into one row per player entry, home then away."""
    return parsed.selectExpr(
        "*", "posexplode(concat(home, away)) AS (place, entry)"
    ).selectExpr(
        "seq",
        "place + 1 AS row_position",
        "game_id",
        "period",
        f"IF(place < size(home), '{HOME}', '{AWAY}') AS homeoraway",
        "entry.*",
    )


def sum_points(entries: str) -> Column:
    """Sum the points in an array of entries; return null if no entry has a value."""
    return F.expr(f"""aggregate({entries}, CAST(NULL AS decimal(38,0)),
        (points, entry) -> coalesce(points + entry.pts, points, entry.pts),
        points -> try_cast(points AS bigint))""")


def _parse_with_duplicate_keys(body: Column) -> Column:
    """Parse JSON with duplicate keys, as a slower fallback when the variant parser rejects it.

    The last value of each key is kept. Each nesting level is parsed from its own JSON string, so
    a type mismatch still affects only that field.
    """

    def parse_field(text: Column, name: str, sql_type: str = "string") -> Column:
        return F.from_json(text, f"{name} {sql_type}")[name].alias(name)

    def parse_entry(text: Column) -> Column:
        stats = (
            parse_field(parse_field(text, "statistics"), name, "variant")
            for name in _STAT_FIELDS
        )
        played = parse_field(text, "played", "variant")
        return F.struct(
            parse_field(text, "personId"), played, F.struct(*stats).alias("statistics")
        )

    def parse_team(name: str) -> Column:
        entries = F.from_json(
            parse_field(parse_field(body, name), "players"), "array<string>"
        )
        return F.struct(F.transform(entries, parse_entry).alias("players")).alias(name)

    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    is_object = F.from_json(body, "map<string, string>", strict_options).isNotNull()
    period = parse_field(body, "period", "variant")
    return F.when(
        is_object, F.struct(period, parse_team("homeTeam"), parse_team("awayTeam"))
    )


def _is_single_json_value(text: Column) -> Column:
    """Check whether the text is a single JSON value with no trailing content.

    Spark's parsers stop at the end of the first value, so the text is wrapped in an array and its
    elements are counted. The second check catches input that closes that array itself.
    """
    wrapped_length = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    length_with_sentinel = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return (wrapped_length == 1) & (length_with_sentinel == 2)


def _variant_to_integer_expr(value: str, sql_type: str) -> str:
    return f"IF(schema_of_variant({value}) = 'BIGINT', try_cast({value} AS {sql_type}), NULL)"


def _entries(team: str) -> Column:
    entries_expr = f"""transform(coalesce(document.{team}.players, array()), entry -> struct(
        entry.personId AS player_id,
        {_variant_to_integer_expr("entry.played", "int")} AS played,
        {_variant_to_integer_expr("entry.statistics.points", "bigint")} AS pts,
        {_variant_to_integer_expr("entry.statistics.fieldGoalsMade", "int")} AS fgm,
        {_variant_to_integer_expr("entry.statistics.fieldGoalsAttempted", "int")} AS fga))"""
    return F.when(F.col("document").isNotNull(), F.expr(entries_expr))
