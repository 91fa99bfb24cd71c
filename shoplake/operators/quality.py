"""The five data quality rules on bronze rows, counted in one pass."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions import EVENT_TYPES, nonfinite, normalize_type, parse_instant

# Rules by name: a condition on bronze columns that is true on a row breaking the rule.
Rules = Mapping[str, Column]

# Rule names, in report order.
RULE_NAMES = ("null_user_id", "invalid_event_type", "null_product_id", "negative_price", "invalid_purchase_price")


# An optional sixth rule, off by default: prices that are NaN or infinite.
FINITE_PRICE_RULE = "non_finite_price"


def rules(finite_price: bool = False, added: Rules | None = None) -> list[tuple[str, Column]]:
    """Each rule as (name, predicate that is true on a violating bronze row).

    NaN is neither below nor at most zero, and a null type breaks no type rule.
    With ``finite_price`` a sixth rule flags NaN and infinite prices, and
    ``added`` rules of the caller's own follow.
    """
    added = dict(added or {})
    if taken := sorted(set(added) & {*RULE_NAMES, *[FINITE_PRICE_RULE] * finite_price}):
        raise ValueError(f"rule names already in use: {', '.join(taken)}")
    t = normalize_type(F.col("event_type"))
    price = F.col("price")
    return [
        ("null_user_id", F.col("user_id").isNull()),
        ("invalid_event_type", F.col("event_type").isNotNull() & ~t.isin(*EVENT_TYPES)),
        ("null_product_id", F.col("product_id").isNull()),
        ("negative_price", price < 0),
        ("invalid_purchase_price", (t == "purchase") & (price.isNull() | (price <= 0))),
    ] + ([(FINITE_PRICE_RULE, F.isnan(price) | (F.abs(price) == F.lit(float("inf"))))] if finite_price else []) + list(added.items())


def custom_rules() -> dict[str, Column]:
    """Three rules to add: no price that is NaN or infinite, a type on every row, and a readable event time."""
    return {
        FINITE_PRICE_RULE: nonfinite(F.col("price")),
        "null_event_type": F.col("event_type").isNull(),
        "invalid_event_time": parse_instant(F.col("event_timestamp")).isNull(),
    }


def broken_rules(finite_price: bool = False, added: Rules | None = None) -> Column:
    """Names of the rules a row breaks, in report order; empty when it breaks none."""
    return F.array_compact(F.array(*[F.when(pred, F.lit(name)) for name, pred in rules(finite_price, added)]))


def breaks_any(finite_price: bool = False, added: Rules | None = None) -> Column:
    """True when a row breaks at least one rule."""
    out = F.lit(False)
    for _, pred in rules(finite_price, added):
        out = out | F.coalesce(pred, F.lit(False))
    return out


def quality_report(bronze: DataFrame, finite_price: bool = False, added: Rules | None = None) -> DataFrame:
    """One row per rule with the number of bronze rows breaking it (one scan, one aggregate)."""
    chosen = rules(finite_price, added)
    counts = bronze.agg(*[F.count_if(F.coalesce(pred, F.lit(False))).alias(f"_{i}") for i, (_, pred) in enumerate(chosen)])
    rows = [F.struct(F.lit(name).alias("rule"), F.col(f"_{i}").alias("violations")) for i, (name, _) in enumerate(chosen)]
    return counts.select(F.inline(F.array(*rows)))


def quarantine_events(bronze: DataFrame, finite_price: bool = False, added: Rules | None = None) -> DataFrame:
    """Every bronze row breaking a rule, with ``broken_rules`` listing them."""
    return bronze.withColumn("broken_rules", broken_rules(finite_price, added)).filter(F.size("broken_rules") > 0)


def passing_rows(bronze: DataFrame, finite_price: bool = False, added: Rules | None = None) -> DataFrame:
    """Bronze rows that break no rule."""
    return bronze.filter(~breaks_any(finite_price, added))


class QualityError(RuntimeError):
    """Raised when bronze breaks a rule and the run must not write silver."""

    def __init__(self, counts: dict[str, int]):
        broken = {k: v for k, v in counts.items() if v}
        super().__init__("data quality rules broken: " + ", ".join(f"{k}={v}" for k, v in broken.items()))
        self.counts = counts
