"""Population filters: the clean view, the cohort, and cohort-scoped child rows.

A :class:`Cohort` holds up to seven optional conditions that are ANDed. Each
is off when None, 0 or False. Every analytic takes a cohort, so the same
filter applies across a whole dashboard.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lifetime playtime at or above this many seconds (10,000 days) is implausible.
PLAUSIBLE_PLAYTIME_LIMIT = 864_000_000

INVENTORY_SCREEN = "Inventory"


def z(c: Column | str) -> Column:
    """``coalesce(c, 0)``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(0))


@dataclass(frozen=True)
class Cohort:
    join_from: dt.date | None = None
    join_to: dt.date | None = None
    min_playtime_min: float | None = None
    max_playtime_h: float | None = None
    min_matches: int | None = None
    played_pvp: bool = False
    opened_inventory: bool = False

    def is_active(self) -> bool:
        return any(
            bool(v)
            for v in (
                self.join_from,
                self.join_to,
                self.min_playtime_min,
                self.max_playtime_h,
                self.min_matches,
                self.played_pvp,
                self.opened_inventory,
            )
        )

    def predicate(self) -> Column:
        """AND of the active column terms (``opened_inventory`` is a join, applied
        separately). NULL join dates or playtimes fail any active bound."""
        terms: list[Column] = []
        if self.join_from:
            terms.append(F.col("join_date") >= F.lit(self.join_from))
        if self.join_to:
            terms.append(F.col("join_date") <= F.lit(self.join_to))
        if self.min_playtime_min:
            terms.append(F.col("playtime_seconds") >= F.lit(float(self.min_playtime_min) * 60))
        if self.max_playtime_h:
            terms.append(F.col("playtime_seconds") <= F.lit(float(self.max_playtime_h) * 3600))
        if self.min_matches:
            terms.append(z("matches_played") >= F.lit(self.min_matches))
        if self.played_pvp:
            terms.append(z("pvp_matches") > 0)
        out = F.lit(True)
        for t in terms:
            out = out & F.coalesce(t, F.lit(False))
        return out


NO_COHORT = Cohort()


def players_clean(players: DataFrame) -> DataFrame:
    """Players whose last fetch was ``ok`` and whose playtime is plausible."""
    return players.filter(
        (F.col("status") == "ok") & (z("playtime_seconds") < PLAUSIBLE_PLAYTIME_LIMIT)
    )


def inventory_openers(screen_opens: DataFrame) -> DataFrame:
    """Distinct ids with a screen-open row named exactly ``Inventory``."""
    return screen_opens.filter(F.col("screen") == INVENTORY_SCREEN).select("user_id").distinct()


def cohort_opened_inventory(players: DataFrame, screen_opens: DataFrame) -> DataFrame:
    return players_clean(players).join(inventory_openers(screen_opens), "user_id", "left_semi").select(
        "user_id"
    )


def cohort_players(players: DataFrame, screen_opens: DataFrame, cohort: Cohort = NO_COHORT) -> DataFrame:
    """``C``: clean players that meet every active cohort term."""
    c = players_clean(players)
    if cohort.is_active():
        c = c.filter(cohort.predicate())
    if cohort.opened_inventory:
        c = c.join(inventory_openers(screen_opens), "user_id", "left_semi")
    return c


def cohort_child_rows(
    child: DataFrame, players: DataFrame, screen_opens: DataFrame, cohort: Cohort = NO_COHORT
) -> DataFrame:
    """A child table's rows for cohort members; with no active term, all rows
    (including those of failed, empty or implausible players)."""
    if not cohort.is_active():
        return child
    ids = cohort_players(players, screen_opens, cohort).select("user_id")
    return child.join(ids, "user_id", "left_semi")
