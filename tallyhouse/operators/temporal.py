"""As-of joins, time-window counts, validity periods and sessionization.

None of these join a key's rows pairwise. Both sides are unioned into one timeline and scanned in a
single pass, so the cost scales with the row count, even for a key that is hot on both sides.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.functions.times import add_seconds
from tallyhouse.operators.running import following, preceding, with_running_aggregates
from tallyhouse.session import materialize


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    id_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add a ``version`` struct with the ``value_cols`` in effect for each event's key and time.

    The match is the version with the greatest (``time_col``, ``id_col``) at or before the event, or
    null if there is none. Both tables must have ``key``, ``time_col`` and ``id_col``. Null keys
    never match. Null timestamps sort first, so a version without one is in effect from the start.
    """
    valid_versions = versions.dropna(subset=[key])
    changes = valid_versions.select(
        key, time_col, id_col, F.struct(time_col, id_col, *value_cols).alias("_change")
    )
    timeline = events.unionByName(changes, allowMissingColumns=True)
    timeline = materialize(timeline).withColumn("_is_event", F.col("_change").isNull())
    forward_filled = with_running_aggregates(
        timeline,
        [key],
        [time_col, "_is_event", id_col],
        version=preceding(F.max, "_change"),
    )
    return forward_filled.filter("_is_event").select(*events.columns, "version")


def count_events_within(
    anchors: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    id_col: str,
    window_seconds: int,
) -> DataFrame:
    """Count the ``events`` for each anchor's key in a window starting at the anchor's timestamp.

    The window includes its start and excludes its end; ``first_event_at`` is its earliest event
    time. ``id_col`` must be unique among the anchors. The count is the number of events at or after
    the start minus the number at or after the end.
    """
    valid_events = events.dropna(subset=[key, time_col])
    event_counts = valid_events.groupBy(key, F.col(time_col).alias("_at")).agg(
        F.count("*").alias("_events")
    )
    start = F.struct(F.col(time_col).alias("_at"), F.lit(1).alias("_sign"))
    end = F.struct(
        add_seconds(F.col(time_col), window_seconds).alias("_at"),
        F.lit(-1).alias("_sign"),
    )
    bounds = anchors.select("*", F.inline(F.array(start, end)))

    timeline = bounds.unionByName(event_counts, allowMissingColumns=True)
    timeline = timeline.withColumn("_is_event", F.col("_events").isNotNull())
    running_counts = with_running_aggregates(
        timeline,
        [key],
        ["_at", "_is_event", id_col],
        _later=following(F.sum, "_events"),
        _next=following(F.min, F.when(F.col("_is_event"), F.col("_at"))),
    )
    anchor_counts = (
        running_counts.filter(~F.col("_is_event"))
        .groupBy(*anchors.columns)
        .agg(
            F.sum(F.col("_sign") * zero_if_null("_later")).alias("events"),
            F.min("_next").alias("first_event_at"),
        )
    )
    first_in_window = F.when(F.col("events") > 0, F.col("first_event_at"))
    return anchor_counts.withColumn("first_event_at", first_in_window)


def build_validity_periods(
    states: DataFrame, key: str, time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive states with equal ``value_cols`` into SCD Type 2 periods.

    ``states`` must have one row per key and non-null timestamp. Periods are numbered by ``version``
    and run from ``valid_from`` up to ``valid_to``, the next period's start, which is null for the
    period flagged ``is_current``.
    """
    history = states.select(
        key, F.col(time_col).alias("valid_from"), F.struct(*value_cols).alias("state")
    )
    previous_state = preceding(F.max, F.struct("valid_from", "state"))
    with_previous = with_running_aggregates(
        history, [key], ["valid_from"], last=previous_state
    )
    changes = with_previous.filter(
        ~F.col("state").eqNullSafe(F.col("last.state"))
    ).drop("last")
    periods = with_running_aggregates(
        materialize(changes),
        [key],
        ["valid_from"],
        earlier=preceding(F.sum, F.lit(1)),
        valid_to=following(F.min, "valid_from"),
    )
    return periods.select(
        key,
        (zero_if_null("earlier") + 1).alias("version"),
        "state.*",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def sessionize(
    intervals: DataFrame, key: str, start_col: str, end_col: str, gap_seconds: int
) -> DataFrame:
    """Add a ``session`` id shared by a key's intervals that overlap or are within ``gap_seconds``.

    Pre-aggregate events to one interval per key and time bucket of ``gap_seconds``, which never
    splits or merges sessions. The window then holds only a few rows per day, even for a hot key.
    """
    window = Window.partitionBy(key).orderBy(start_col, end_col)
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "_opens", F.col(start_col) > add_seconds(max_previous_end, gap_seconds)
    )
    return flagged.withColumn("session", F.count_if("_opens").over(window)).drop(
        "_opens"
    )
