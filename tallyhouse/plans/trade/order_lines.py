"""Order line facts: each line joined to its order, activity and coupon."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import clock_date
from tallyhouse.functions.values import money, quantity
from tallyhouse.operators.enrich import lookup_code_name
from tallyhouse.operators.joins import union_all
from tallyhouse.sinks.tables import Table
from tallyhouse.sources.changes import field, fields, is_insert
from tallyhouse.streaming.event_time import emit_in_event_time_order
from tallyhouse.streaming.join_job import (
    JoinJob,
    SideLookup,
    JoinSides,
    filter_by_keys,
    side,
    thinned,
    with_join_sides,
)

# IDs of a fact's source messages. A later line message, or the same line with a later joined row, is a newer version.
LINE_VERSION_COLUMNS = (
    "line_msg_id",
    "order_msg_id",
    "activity_msg_id",
    "coupon_msg_id",
)

# Maps each right side of the join to the order line column it joins on.
_JOIN_KEYS = {"order": "line.order_id", "activity": "line.id", "coupon": "line.id"}


class OrderLines(JoinJob):
    """Joins each order line with the order, activity and coupon committed within five seconds of it.

    A line with no matching order or an unknown source type is excluded and deletes any existing fact with its id.
    """

    name = "trade_order_detail"
    within_seconds = 5
    bookkeeping = LINE_VERSION_COLUMNS
    output = Table(
        "dwd_trade_order_detail",
        """id string, order_id string, user_id string, sku_id string, sku_name string, province_id string,
        activity_id string, activity_rule_id string, coupon_id string, date_id string, create_time string,
        source_id string, source_type string, source_type_name string, sku_num int,
        split_original_amount decimal(38,2), split_activity_amount decimal(16,2), split_coupon_amount decimal(16,2),
        split_total_amount decimal(16,2), ts bigint, present boolean,
        line_msg_id bigint, order_msg_id bigint, activity_msg_id bigint, coupon_msg_id bigint""",
        key=("id",),
        version=LINE_VERSION_COLUMNS,
    )

    def inputs_by_stream(self) -> list[DataFrame]:
        changes = self.streams.timed_changes(
            "order_detail", "order_info", "order_detail_activity", "order_detail_coupon"
        )
        line_join_key = field("order_detail_id").alias("refers_to")
        sides = with_join_sides(
            changes,
            line=side(
                is_insert("order_detail") & field("id").isNotNull(),
                *fields(
                    "id",
                    "order_id",
                    "sku_id",
                    "sku_name",
                    "create_time",
                    "source_id",
                    "source_type",
                ),
                quantity(field("sku_num")).alias("sku_num"),
                *(
                    money(field(name)).alias(name)
                    for name in (
                        "order_price",
                        "split_activity_amount",
                        "split_coupon_amount",
                        "split_total_amount",
                    )
                ),
            ),
            order=side(
                is_insert("order_info"),
                field("id").alias("refers_to"),
                *fields("user_id", "province_id"),
            ),
            activity=side(
                is_insert("order_detail_activity"),
                line_join_key,
                *fields("activity_id", "activity_rule_id"),
            ),
            coupon=side(
                is_insert("order_detail_coupon"), line_join_key, *fields("coupon_id")
            ),
        )
        return [sides]

    def holdback_seconds(self) -> int:
        """Return the output delay: a line is buffered by each chained join, then until its event-time second ends."""
        return len(_JOIN_KEYS) * (self.within_seconds + 1) + 1

    def filed_under(self, side_name: str) -> tuple[str, ...]:
        return ("id", "order_id") if side_name == "line" else ("refers_to",)

    def related(self, lookup: SideLookup, new_sides: JoinSides) -> JoinSides:
        candidate_lines = lookup(
            union_all(
                new_sides[name].select(f"{name}.refers_to") for name in _JOIN_KEYS
            )
        )["line"]
        affected_lines = union_all(
            filter_by_keys(
                candidate_lines, join_key, new_sides[name].select(f"{name}.refers_to")
            )
            for name, join_key in _JOIN_KEYS.items()
        )
        lines = affected_lines.unionByName(new_sides["line"])
        return lookup(lines.select(F.explode(F.array("line.id", "line.order_id")))) | {
            "line": affected_lines
        }

    def pair(self, line: DataFrame, **right_sides: DataFrame) -> DataFrame:
        joined = thinned(line, ["line.id"], ["line.msg_id"])
        for name, join_key in _JOIN_KEYS.items():
            candidates = thinned(
                right_sides[name],
                [f"{name}.refers_to", f"{name}.ts"],
                [f"{name}.msg_id"],
            )
            joined = self.join_close(
                joined, candidates, (join_key, f"{name}.refers_to"), "left"
            )
        if not joined.isStreaming:
            return joined
        # Without reordering, fully matched lines are emitted first, so unmatched lines become late data downstream.
        return emit_in_event_time_order(
            joined.withColumnRenamed("line_time", "event_time")
        )

    def finish(self, joined: DataFrame, batch_id: int) -> DataFrame:
        facts = joined.select(
            "line.*",
            "order.user_id",
            "order.province_id",
            "activity.activity_id",
            "activity.activity_rule_id",
            "coupon.coupon_id",
            clock_date("line.create_time").alias("date_id"),
            (F.col("line.sku_num") * F.col("line.order_price")).alias(
                "split_original_amount"
            ),
            *(
                F.col(f"{name}.msg_id").alias(f"{name}_msg_id")
                for name in ("line", *_JOIN_KEYS)
            ),
        )
        enriched = lookup_code_name(
            facts,
            self.inputs.dictionary(),
            "source_type",
            "source_type_name",
            known="known_source",
        )
        return enriched.withColumn(
            "present", F.col("known_source") & F.col("order_msg_id").isNotNull()
        )


def trade_order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fact row for each order line."""
    return OrderLines.run_once(spark, data_dir).result()
