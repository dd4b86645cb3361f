"""The link joins of the model: damage -> tsunami -> event.

Both links are plain inner equi-joins on unique ids.  All three tables grow
together, so no side is broadcast by hint; Spark chooses sort-merge joins and
adaptive execution converts a side to broadcast only when its measured size is
under the broadcast threshold, and splits skewed partitions.  Null link ids
never match, and Catalyst filters them out before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from runup.sources.tables import Model


def _pick(df: DataFrame, cols: Sequence[str], renames: dict[str, str]) -> DataFrame:
    return df.select([df[c].alias(renames.get(c, c)) for c in cols])


def tsunami_events(
    model: Model,
    event_cols: Sequence[str] = (),
    tsunami_cols: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Tsunami rows joined to their event, with only the requested columns.

    With ``how="left"`` rows without an event stay, and its columns are null.
    """
    t = _pick(model.tsunami, ["event_id", *tsunami_cols], {})
    e = _pick(model.event, ["id", *event_cols], {"id": "_event_pk"})
    return t.join(e, t["event_id"] == e["_event_pk"], how).drop("_event_pk")


def damage_chain(
    model: Model,
    event_cols: Sequence[str] = (),
    tsunami_cols: Sequence[str] = (),
    damage_cols: Sequence[str] = (),
) -> DataFrame:
    """Damage rows joined to their tsunami row and its event.

    Rows with a null or dangling link drop out.  Only the requested columns of
    each table are carried, so every scan reads just those columns.
    """
    d = _pick(model.damage, ["tsunami_id", *damage_cols], {})
    t = _pick(model.tsunami, ["id", "event_id", *tsunami_cols], {"id": "_tsunami_pk"})
    e = _pick(model.event, ["id", *event_cols], {"id": "_event_pk"})
    dt = d.join(t, d["tsunami_id"] == t["_tsunami_pk"], "inner")
    return dt.join(e, dt["event_id"] == e["_event_pk"], "inner").drop("_tsunami_pk", "_event_pk")
