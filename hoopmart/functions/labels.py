"""Display labels and image URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOME = "Home"
AWAY = "Away"

# Image service URLs for team logos and player headshots; %s is the team or player id.
LOGO_URL_TEMPLATE = "https://img.example.org/logos/%s/primary/L/logo.svg"
HEADSHOT_URL_TEMPLATE = "https://img.example.org/headshots/260x190/%s.png"


def full_name(first_name: Column, last_name: Column) -> Column:
    """Concatenate the first and last name with a space, skipping nulls."""
    return F.concat_ws(" ", first_name, last_name)


def build_logo_url(team_id: Column) -> Column:
    return F.format_string(LOGO_URL_TEMPLATE, team_id)


def build_headshot_url(player_id: Column) -> Column:
    return F.format_string(HEADSHOT_URL_TEMPLATE, player_id)


def coalesce_unknown(col_name: str) -> Column:
    """Replace nulls in a label column with "Unknown", preserving the column name."""
    return F.coalesce(col_name, F.lit("Unknown")).alias(col_name)
