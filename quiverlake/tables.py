"""The six latest-state player tables, handed to analytics as one value."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class PlayerTables:
    players: DataFrame
    equipment: DataFrame
    screen_opens: DataFrame
    purchases: DataFrame
    sessions: DataFrame
    matches: DataFrame
    # Close of the export: start of the UTC day after the latest fetch. Used as
    # the default reporting instant so results do not depend on the wall clock.
    export_close: dt.datetime | None = None

    @classmethod
    def from_dict(cls, tables: dict[str, DataFrame], export_close=None) -> "PlayerTables":
        return cls(
            players=tables["players"],
            equipment=tables["player_equipment"],
            screen_opens=tables["player_screen_opens"],
            purchases=tables["player_purchases"],
            sessions=tables["player_sessions"],
            matches=tables["player_matches"],
            export_close=export_close,
        )

    def child(self, name: str) -> DataFrame:
        """A child table by short or full name (``equipment`` or ``player_equipment``)."""
        short = name.removeprefix("player_")
        return getattr(self, short)

    def resolve_as_of(self, as_of: dt.datetime | None) -> dt.datetime:
        if as_of is not None:
            return utc_instant(as_of)
        if self.export_close is None:
            raise ValueError("as_of is required when the tables carry no export close time")
        return self.export_close


def export_close_of(max_fetched_micros: int | None) -> dt.datetime | None:
    """Start of the UTC day after the latest fetch (given in epoch microseconds)."""
    if max_fetched_micros is None:
        return None
    day = max_fetched_micros // 86_400_000_000 + 1
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)


def utc_instant(ts: dt.datetime) -> dt.datetime:
    """A timezone-aware instant; naive datetimes are read as UTC."""
    return ts if ts.tzinfo is not None else ts.replace(tzinfo=dt.timezone.utc)
