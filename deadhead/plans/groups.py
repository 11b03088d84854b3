"""Group linked orders and duplicate city records using connected components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deadhead.operators.components import with_component
from deadhead.operators.joins import aggregate_per_key
from deadhead.operators.lookups import NO_ORDER
from deadhead.operators.places import build_duplicate_city_edges
from deadhead.sources.tables import Source, resolve_tables
from deadhead.workspace import materialize


def linked_order_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group orders connected by shared moves, to identify all orders affected by a correction to one of them."""
    legs = resolve_tables(spark, source).legs.filter(F.col("leg_order") != NO_ORDER)
    legs = legs.withColumnRenamed("leg_order", "order_number")
    # Linking each order to its move's minimum order number gives the same components as linking all pairs in the move.
    moves = aggregate_per_key(
        legs,
        ["move_number"],
        F.min("order_number").alias("one"),
        F.max("order_number").alias("last"),
    )
    shared_move_legs = legs.join(
        moves.filter(F.col("one") != F.col("last")), "move_number"
    )
    edges = shared_move_legs.select("one", F.col("order_number").alias("other"))
    orders = materialize(
        with_component(legs.groupBy("order_number").count(), "order_number", edges)
    )
    groups = aggregate_per_key(
        orders,
        ["component"],
        F.min("order_number").alias("group_id"),
        F.count("*").alias("group_orders"),
        F.sum("count").alias("group_legs"),
    )
    return orders.join(groups, "component").select(
        "order_number", "group_id", "group_orders", "group_legs"
    )


def city_merge_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group duplicate city records, which cause false gaps, and map each to its group's most frequent code."""
    tables = resolve_tables(spark, source)
    city_refs = tables.legs.select(
        F.explode(F.array("start_city", "end_city")).alias("cty_code")
    )
    cities = tables["city"].join(
        city_refs.groupBy("cty_code").count(), "cty_code", "left"
    )
    cities = cities.select("cty_code", F.zeroifnull("count").alias("leg_uses"))
    cities = materialize(
        with_component(cities, "cty_code", build_duplicate_city_edges(tables["city"]))
    )
    main_code = F.min_by("cty_code", F.struct(-F.col("leg_uses"), "cty_code"))
    groups = aggregate_per_key(
        cities,
        ["component"],
        main_code.alias("main_code"),
        F.count("*").alias("group_size"),
    )
    return cities.join(groups, "component").select(
        "cty_code", "main_code", "group_size", "leg_uses"
    )
