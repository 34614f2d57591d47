"""Suites: the data-quality audit (one count per check) and the validation suite
(violations per table and rule) that gates publishing.

Row-level rules on one table are evaluated together in a single aggregate, so
each table is scanned once for all of its row rules; relationship rules are
anti joins.  Each suite returns one small DataFrame of counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.contracts import (
    ADDRESS_TYPES,
    CAPACITY_STATES,
    DISCOUNT_TYPES,
    EVENT_TYPES,
    ISSUE_TYPES,
    ITEM_STATUSES,
    ORDER_STATUSES,
    PROMOTION_TYPES,
    REFUND_TYPES,
    REQUIRED_COLUMNS,
    SEVERITIES,
    TABLE_NAMES,
    key_of,
    schema_of,
)
from platewise.operators.delivery import event_sequence_check
from platewise.operators.derive import diner_addresses
from platewise.operators.promotions import redemption_audit
from platewise.quality import checks as c
from platewise.quality.checks import flag


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def rule_counts(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    """Evaluate several row rules over one table in a single scan.

    Returns ``table_name, rule, violations`` with one row per rule.
    """
    names = list(rules)
    wide = df.agg(*[F.count_if(flag(rules[n])).alias(f"r{i}") for i, n in enumerate(names)])
    stacked = F.inline(
        F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"r{i}").alias("violations")) for i, n in enumerate(names)])
    )
    return wide.select(stacked).select(F.lit(table).alias("table_name"), "rule", "violations")


def _count(df: DataFrame, table: str, rule: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations"
    )


def _single(df: DataFrame, table: str, rule: str) -> DataFrame:
    """A one-row, one-column count as a rule row."""
    col = df.columns[0]
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col(col).cast("bigint").alias("violations"))


def data_quality_audit(tables: dict[str, DataFrame], orders: DataFrame) -> DataFrame:
    """Every audit check as ``check_name, violations``; healthy data gives zeros
    (except where the raw feed legitimately repeats rows)."""
    frames = [
        c.dq_primary_keys(tables).select(
            F.concat(F.lit("primary_key:"), "key_name").alias("check_name"), F.col("duplicate_count").alias("violations")
        ),
        c.dq_foreign_keys(tables).select(
            F.concat(F.lit("foreign_key:"), "relationship").alias("check_name"), F.col("orphan_count").alias("violations")
        ),
        rule_counts(
            orders,
            "food_orders",
            {
                "required_fields": c.required_fields_rule(),
                "order_timestamps": c.order_timestamps_rule(),
                "lifecycle_fields": c.lifecycle_fields_rule(),
                "order_totals": c.order_totals_rule(),
                "negative_amounts": c.negative_amounts_rule(),
            },
        ).select(F.col("rule").alias("check_name"), "violations"),
        c.dq_vocabularies(tables)
        .groupBy("column_name")
        .agg(F.sum("row_count").alias("violations"))
        .select(F.concat(F.lit("vocabulary:"), "column_name").alias("check_name"), "violations"),
    ]
    singles = {
        "order_geography": c.dq_order_geography(orders, tables["diners"], tables["restaurants"]),
        "excess_refunds": c.dq_excess_refunds(tables["refunds"], orders),
        "missing_delivery_event": c.dq_missing_delivery_event(orders, tables["delivery_events"]),
        "terminal_events": c.dq_terminal_events(orders, tables["delivery_events"]),
        "item_values": c.dq_item_values(tables["order_lines"]),
        "refund_amounts": c.dq_refund_amounts(tables["refunds"]),
        "event_partners": c.dq_event_partners(tables["delivery_events"], orders, tables["couriers"]),
        "refund_links": c.check_refund_links(tables["refunds"], orders),
        "issue_times": c.check_issue_times(tables["order_issues"], orders),
        "rating_links": c.check_rating_links(tables["ratings"], orders, tables["diners"]),
    }
    for name, df in singles.items():
        frames.append(df.select(F.lit(name).alias("check_name"), F.col(df.columns[0]).cast("bigint").alias("violations")))
    listed = {
        "duplicate_addresses": c.dq_duplicate_addresses(tables["diners"]),
        "orders_without_items": c.dq_orders_without_items(orders, tables["order_lines"]),
        "duplicate_items": c.dq_duplicate_items(tables["order_lines"]),
    }
    for name, df in listed.items():
        frames.append(df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), "violations"))
    return _union([f.select("check_name", F.col("violations").cast("bigint")) for f in frames])


# Exports whose rows may repeat: rows sharing a key must be exact copies.
COPY_LOGS = ("food_orders", "order_lines", "delivery_events", "ratings")


def _vocabulary(column: str, allowed) -> Column:
    """Value outside the vocabulary; a null fails too."""
    return F.col(column).isNull() | ~F.col(column).isin(list(allowed))


def _not_null(table: str, extra: tuple[str, ...] = ()) -> dict[str, Column]:
    """One rule per required column (``not_null:<column>``): the value is null."""
    return {f"not_null:{col}": F.col(col).isNull() for col in dict.fromkeys([*REQUIRED_COLUMNS[table], *extra])}


def schema_violations(spark, folder: str) -> DataFrame:
    """Declared columns missing from each export file (read from the file footers)."""
    from platewise.sources.tables import table_path

    rows = []
    for t in TABLE_NAMES:
        present = set(spark.read.parquet(table_path(folder, t)).columns)
        missing = [f for f in schema_of(t).fieldNames() if f not in present]
        rows.append((t, "schema_columns", len(missing)))
    return spark.createDataFrame(rows, "table_name string, rule string, violations bigint")


def marketplace_validation(
    tables: dict[str, DataFrame],
    orders: DataFrame,
    financials: DataFrame,
    redemptions: DataFrame | None = None,
) -> DataFrame:
    """The validation suite: ``table_name, rule, violations`` for keys, required fields
    (one ``not_null:<column>`` rule per column), relationships, vocabularies, dates, geography, values, the event lifecycle,
    ratings, tickets, refunds, promotions and derived financials.

    Vocabulary rules here fail a null value, unlike the audit.  Row rules of a
    table share one scan.  With ``redemptions`` (promotions attributed to orders)
    their dates, minimums and amounts are checked against order and promotion.
    """
    cities, diners, restaurants, couriers = (tables[t] for t in ("cities", "diners", "restaurants", "couriers"))
    frames: list[DataFrame] = []

    for t in TABLE_NAMES:
        if t in COPY_LOGS:
            frames.append(_copies_rule(tables[t], t))
        else:
            frames.append(
                tables[t]
                .agg((F.count(F.lit(1)) - F.count_distinct(key_of(t))).alias("violations"))
                .select(F.lit(t).alias("table_name"), F.lit("unique_key").alias("rule"), "violations")
            )

    city_dims = cities.select(
        F.col("city_id").alias("_city"),
        F.col("market_id").alias("_city_market"),
        F.col("launch_date").alias("_city_launch"),
        F.col("market_launch_date").alias("_market_launch"),
        F.col("latitude").alias("_clat"),
        F.col("longitude").alias("_clon"),
    )
    frames.append(
        rule_counts(
            cities,
            "cities",
            {
                **_not_null("cities"),
                "launch_before_market": F.col("launch_date") < F.col("market_launch_date"),
                "latitude_range": ~F.col("latitude").between(-90, 90),
                "longitude_range": ~F.col("longitude").between(-180, 180),
                "population_present": F.col("population").isNull(),
            },
        )
    )
    frames.append(
        rule_counts(
            diners.join(city_dims, F.col("home_city_id") == F.col("_city"), "left"),
            "diners",
            {
                **_not_null("diners"),
                "market_of_city": F.col("market_id") != F.col("_city_market"),
                "signup_before_city_launch": F.to_date("signup_timestamp") < F.col("_city_launch"),
                "mobility_date": F.col("is_mobility_user")
                & (F.col("mobility_signup_date").isNull() | (F.col("mobility_signup_date") > F.to_date("signup_timestamp"))),
                "membership_date": F.col("membership_status").isNotNull()
                & (F.col("membership_start_date").isNull() | (F.col("membership_start_date") < F.to_date("signup_timestamp"))),
            },
        )
    )
    addresses = diner_addresses(diners).join(
        diners.select("user_id", "home_city_id", "signup_timestamp"), "user_id"
    ).join(city_dims, F.col("city_id") == F.col("_city"), "left")
    frames.append(
        rule_counts(
            addresses,
            "diners.addresses",
            {
                "address_type": _vocabulary("address_type", ADDRESS_TYPES),
                "city_is_home_city": F.col("city_id") != F.col("home_city_id"),
                "created_before_signup": F.col("created_at") < F.col("signup_timestamp"),
                "coordinates_present": F.col("latitude").isNull() | F.col("longitude").isNull(),
                "near_city_centre": (F.abs(F.col("latitude") - F.col("_clat")) > 0.5)
                | (F.abs(F.col("longitude") - F.col("_clon")) > 0.5),
            },
        )
    )
    for t, df, rating in (("restaurants", restaurants, "restaurant_rating"), ("couriers", couriers, "partner_rating")):
        rules = {
            **_not_null(t),
            "market_of_city": F.col("market_id") != F.col("_city_market"),
            "onboard_before_launch": (F.col("onboard_date") < F.col("_city_launch")) | (F.col("onboard_date") < F.col("_market_launch")),
            "offboard_before_onboard": F.col("offboard_date") < F.col("onboard_date"),
            "rating_range": ~F.col(rating).between(1, 5),
        }
        if t == "restaurants":
            rules["delivery_radius_positive"] = F.col("delivery_radius_km") <= 0
        frames.append(rule_counts(df.join(city_dims, F.col("city_id") == F.col("_city"), "left"), t, rules))

    status_rows = tables["restaurant_status"]
    frames.append(
        rule_counts(
            status_rows,
            "restaurant_status",
            {
                **_not_null("restaurant_status"),
                "capacity_status": _vocabulary("capacity_status", CAPACITY_STATES),
                "accepting_needs_prep_time": F.col("is_accepting_orders")
                & (F.col("estimated_prep_time_min").isNull() | (F.col("estimated_prep_time_min") <= 0)),
                "refusing_has_no_prep_time": ~F.col("is_accepting_orders") & F.col("estimated_prep_time_min").isNotNull(),
                "snapshot_in_period": (F.col("snapshot_at") < F.lit(c.PERIOD_START).cast("timestamp_ntz"))
                | (F.col("snapshot_at") >= F.lit(c.PERIOD_END).cast("timestamp_ntz")),
            },
        )
    )

    address_owner = diner_addresses(diners).select("address_id", F.col("user_id").alias("_address_user"))
    order_rows = orders.join(address_owner, "address_id", "left")
    frames.append(
        rule_counts(
            order_rows,
            "food_orders",
            {
                **_not_null("food_orders", c.REQUIRED_ORDER_FIELDS),
                "order_status": _vocabulary("order_status", ORDER_STATUSES),
                "order_timestamps": c.order_timestamps_rule(),
                "lifecycle_fields": c.lifecycle_fields_rule(),
                "order_totals": c.order_totals_rule(),
                "negative_amounts": c.negative_amounts_rule(),
                "address_of_user": F.col("_address_user").isNull() | (F.col("_address_user") != F.col("user_id")),
            },
        )
    )
    frames.append(_courier_geography(orders, couriers))
    frames.append(_single(c.dq_order_geography(orders, diners, restaurants), "food_orders", "order_geography"))
    frames.append(_count(c.dq_orders_without_items(orders, tables["order_lines"]), "food_orders", "has_items"))
    frames.append(
        rule_counts(
            tables["order_lines"],
            "order_lines",
            {
                **_not_null("order_lines"),
                "item_status": _vocabulary("item_status", ITEM_STATUSES),
                "item_values": c.item_values_rule(),
                "flag_implies_status": (F.col("missing_item_flag") & (F.col("item_status") != "MISSING"))
                | (F.col("substitution_flag") & (F.col("item_status") != "SUBSTITUTED")),
            },
        )
    )
    frames.append(
        rule_counts(
            tables["delivery_events"],
            "delivery_events",
            {**_not_null("delivery_events"), "event_type": _vocabulary("event_type", EVENT_TYPES)},
        )
    )
    frames.append(
        rule_counts(
            event_sequence_check(tables["delivery_events"], orders), "",
            {"has_events": F.col("no_events"), "lifecycle_sequence": ~F.col("no_events")},
        ).withColumn("table_name", F.when(F.col("rule") == "has_events", "food_orders").otherwise("delivery_events"))
    )
    frames.append(_single(c.dq_event_partners(tables["delivery_events"], orders, couriers), "delivery_events", "courier_geography"))
    frames.append(rule_counts(tables["ratings"], "ratings", _not_null("ratings")))
    frames.append(_single(c.check_rating_links(tables["ratings"], orders, diners), "ratings", "rating_links"))
    frames.append(
        rule_counts(
            tables["order_issues"],
            "order_issues",
            {
                **_not_null("order_issues"),
                "issue_type": _vocabulary("issue_type", ISSUE_TYPES),
                "severity": _vocabulary("severity", SEVERITIES),
            },
        )
    )
    frames.append(_single(c.check_issue_times(tables["order_issues"], orders), "order_issues", "issue_times"))
    frames.append(
        rule_counts(
            tables["refunds"],
            "refunds",
            {**_not_null("refunds"), "refund_type": _vocabulary("refund_type", REFUND_TYPES)},
        )
    )
    frames.append(_single(c.check_refund_links(tables["refunds"], orders), "refunds", "refund_links"))
    promos = tables["promotions"]
    frames.append(
        rule_counts(
            promos,
            "promotions",
            {
                **_not_null("promotions"),
                "discount_type": _vocabulary("discount_type", DISCOUNT_TYPES),
                "promotion_type": _vocabulary("promotion_type", PROMOTION_TYPES),
                "start_after_end": F.col("start_date") > F.col("end_date"),
                "value_positive": F.col("discount_value") <= 0,
                "minimum_not_negative": F.col("minimum_order_value") < 0,
                "cap_positive": F.col("maximum_discount") <= 0,
                "dates_in_period": (F.col("start_date") < F.lit(c.PERIOD_START).cast("date"))
                | (F.col("end_date") >= F.lit(c.PERIOD_END).cast("date")),
            },
        )
    )
    if redemptions is not None:
        frames.append(
            _single(redemption_audit(redemptions, orders, promos), "promotion_redemptions", "redemption_rules")
        )
    frames.append(
        rule_counts(
            financials,
            "order_financials",
            {
                "negative_component": c.financial_values_rule(),
                "margin_reconciles": c.margin_reconciliation_rule(),
            },
        )
    )
    frames.append(_count(orders.select("order_id").join(financials.select("order_id"), "order_id", "left_anti"), "order_financials", "one_per_order"))
    frames.append(
        c.foreign_key_orphans(tables).select(
            F.split("relationship", "\\.").getItem(0).alias("table_name"),
            F.concat(F.lit("foreign_key:"), "relationship").alias("rule"),
            F.col("orphan_count").alias("violations"),
        )
    )
    return _union([f.select("table_name", "rule", F.col("violations").cast("bigint")) for f in frames])


def _courier_geography(orders: DataFrame, couriers: DataFrame) -> DataFrame:
    """Orders whose courier is unknown or works elsewhere.

    Orders are counted per courier, city and market first: an account that holds a large share
    of them meets the couriers as a few rows.
    """
    home = couriers.select(F.col("partner_id").alias("delivery_partner_id"), F.col("city_id").alias("_pc"), F.col("market_id").alias("_pm"))
    served = orders.where("delivery_partner_id IS NOT NULL").groupBy("delivery_partner_id", "city_id", "market_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    wrong = F.col("_pc").isNull() | (F.col("_pc") != F.col("city_id")) | (F.col("_pm") != F.col("market_id"))
    found = served.join(home, "delivery_partner_id", "left").agg(F.coalesce(F.sum(F.when(wrong, F.col("n"))), F.lit(0)))
    return _single(found, "food_orders", "courier_geography")


def _copies_rule(df: DataFrame, table: str) -> DataFrame:
    """Rows sharing the key that are not exact copies of each other.

    For food_orders the key is (order_id, updated_at), for delivery_events
    (event_id, received_at), as an event may be delivered again later; for the other
    child logs it is the first column.  Counted as distinct rows minus distinct keys.
    """
    versions = {"food_orders": ["order_id", "updated_at"], "delivery_events": ["event_id", "received_at"]}
    keys = versions.get(table, [key_of(table)])
    # Distinct rows minus distinct keys, in one pass: each key contributes its
    # distinct rows beyond the first (a null key is one key, as in DISTINCT).
    per_key = df.distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return per_key.agg(F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit("copies_share_key").alias("rule"), "violations"
    )


def total_violations(report: DataFrame) -> DataFrame:
    """One row with the sum of a validation report's violations."""
    return report.agg(F.coalesce(F.sum("violations"), F.lit(0)).cast("bigint").alias("violations"))
