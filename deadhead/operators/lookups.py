"""Lookups against the smaller tables. Each is a left join: all rows are kept, with nulls where nothing matches.

No broadcast hints are used, because orders, tractors and drivers grow with the fleet. Spark
broadcasts a table whose size is under its threshold and shuffles otherwise. There are nearly as many orders as
legs, so orders are first reduced with `prefilter_orders`, and the hot key, order 0, is excluded from the
join to avoid skew. Lookup keys must be unique; `lookup_key_check` verifies that.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deadhead.functions.numbers import is_finite
from deadhead.functions.text import format_city_label, loosely
from deadhead.operators.joins import fits_broadcast, aggregate_per_key
from deadhead.operators.key_filter import KeyFilter

# Sentinel order number for an empty run. The report also writes it as ``missing_order`` where there is no gap.
NO_ORDER = 0


def _join_lookup(
    rows: DataFrame, table: DataFrame, on: dict[str, str], **added: str
) -> DataFrame:
    """Left join ``table``. The join keys ``on`` and the ``added`` columns both map output names to its columns."""
    lookup = table.selectExpr(
        *(f"{column} AS {name}" for name, column in (on | added).items())
    )
    return rows.join(lookup, list(on), "left")


def _join_lookup_normalized(
    rows: DataFrame, table: DataFrame, on: dict[str, str], **added: str
) -> DataFrame:
    """Like `_join_lookup`, on one key normalized with `loosely`. Duplicate matches resolve to the smallest raw key."""
    ((left_key, right_key),) = on.items()
    values = (F.min_by(column, right_key).alias(name) for name, column in added.items())
    deduplicated = aggregate_per_key(
        table.withColumn("_id", loosely(right_key)), ["_id"], *values
    )
    return rows.join(deduplicated, loosely(left_key) == F.col("_id"), "left").drop(
        "_id"
    )


def _join_order_lookup(
    rows: DataFrame, orders: DataFrame, order: str, **added: str
) -> DataFrame:
    """Like `_join_lookup`, but avoid skew from rows whose order is 0 or null.

    These rows match nothing in the join, and are salted evenly across tasks so that ``rows`` is computed only once.
    The attributes of order 0 come from a scalar subquery.
    """
    salt_cols = [
        column for column in ("leg_number", "driver_name") if column in rows.columns
    ][:1]
    if not salt_cols or fits_broadcast(orders):
        return _join_lookup(rows, orders, {order: "ord_hdrnumber"}, **added)
    key = F.col("ord_hdrnumber")
    values = [F.col(column).alias(name) for name, column in added.items()]
    has_order = F.col(order) != NO_ORDER
    salted_key = F.when(has_order, F.col(order)).otherwise(F.xxhash64(*salt_cols))
    joined = rows.join(
        orders.select(key.alias("_order"), *values),
        (salted_key == F.col("_order")) & has_order,
        "left",
    )
    placeholder = (
        orders.filter(key == NO_ORDER).select(F.min(F.struct(*values))).scalar()
    )
    filled = {
        name: F.when(~has_order, placeholder[name]).otherwise(F.col(name))
        for name in added
    }
    return joined.withColumns(filled).drop("_order")


def prefilter_orders(legs: DataFrame, orders: DataFrame) -> DataFrame:
    """Filter ``orders`` to those ``legs`` reference, plus a few false positives, unless small enough to broadcast.

    Building the filter runs one job over one column of the legs; see `KeyFilter`.
    """
    if fits_broadcast(orders):
        return orders
    return orders.filter(
        KeyFilter.of(legs.select("leg_order")).admits(F.col("ord_hdrnumber"))
    )


def with_branch(
    rows: DataFrame, tractors: DataFrame, normalize: bool = False
) -> DataFrame:
    """Look up ``tractor_branch`` by ``tractor``. If ``normalize``, ignore case and trailing spaces."""
    join_fn = _join_lookup_normalized if normalize else _join_lookup
    return join_fn(
        rows, tractors, {"tractor": "trc_number"}, tractor_branch="trc_branch"
    )


def with_fleet_manager(
    rows: DataFrame, drivers: DataFrame, normalize: bool = False
) -> DataFrame:
    """Look up ``fleet_manager`` by ``driver_name``. If ``normalize``, ignore case and trailing spaces."""
    join_fn = _join_lookup_normalized if normalize else _join_lookup
    return join_fn(
        rows, drivers, {"driver_name": "mpp_id"}, fleet_manager="mpp_teamleader"
    )


def with_order(
    rows: DataFrame, orders: DataFrame, order: str = "leg_order"
) -> DataFrame:
    """Add the attributes of ``order``. ``order_number`` equals it if the order exists, and is null otherwise."""
    return _join_order_lookup(
        rows,
        orders,
        order,
        order_number="ord_hdrnumber",
        bill_to="ord_billto",
        stop_count="ord_stopcount",
        ref_number="ord_refnum",
        shipper_city="ord_origincity",
        delivery_city="ord_destcity",
    )


def with_known_order(
    rows: DataFrame, orders: DataFrame, order: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the value of ``order`` if that order exists, else null."""
    return _join_order_lookup(rows, orders, order, **{output_col: "ord_hdrnumber"})


def with_city_labels(rows: DataFrame, cities: DataFrame, *code_cols: str) -> DataFrame:
    """Add a label for each city code column, e.g. ``end_city_state`` for ``end_city``."""
    labelled = cities.withColumn("label", format_city_label())
    for code_col in code_cols:
        rows = _join_lookup(
            rows, labelled, {code_col: "cty_code"}, **{f"{code_col}_state": "label"}
        )
    return rows


def filter_geocoded_cities(cities: DataFrame) -> DataFrame:
    """Return the cities with finite coordinates, adding the coordinates as a ``place`` struct."""
    coordinates = F.struct(
        F.col("cty_latitude").alias("latitude"),
        F.col("cty_longitude").alias("longitude"),
    )
    return cities.filter(
        is_finite("cty_latitude") & is_finite("cty_longitude")
    ).withColumn("place", coordinates)


def with_coordinates(rows: DataFrame, cities: DataFrame, *code_cols: str) -> DataFrame:
    """Add coordinates for each city code column, e.g. ``end_city_place`` for ``end_city``."""
    geocoded = filter_geocoded_cities(cities)
    for code_col in code_cols:
        rows = _join_lookup(
            rows, geocoded, {code_col: "cty_code"}, **{f"{code_col}_place": "place"}
        )
    return rows


def with_miles(
    rows: DataFrame,
    lanes: DataFrame,
    origin: str = "missing_start",
    destination: str = "missing_end",
    output_col: str = "miles",
) -> DataFrame:
    """Add the road distance from the ``origin`` label to the ``destination`` label. Lanes are directed."""
    return _join_lookup(
        rows,
        lanes,
        {origin: "origin", destination: "destination"},
        **{output_col: "miles"},
    )
