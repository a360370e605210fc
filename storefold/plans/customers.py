"""What each real customer bought and owes, and whether they are likely to return."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefold.functions.columns import date_lit, is_live
from storefold.plans.marts import clean_sales_fact
from storefold.plans.patterns import unlinked_invoices
from storefold.plans.staging import stg_shop_orders
from storefold.session import stored
from storefold.settings import DEFAULT_AS_OF

DEC28 = "decimal(28,2)"


def single_customer_view(crosswalk: DataFrame, erp_sale: DataFrame, shop_orders: DataFrame, ledger_invoices: DataFrame) -> DataFrame:
    """Purchases in all three systems and the open balance, per master customer of ``crosswalk``.

    An invoice for a sale or shop order is not another purchase. Whatever leads to no master is in the row with
    NULL ``master_id``. Purchases are added up per customer of their system before they meet the crosswalk.
    """
    entry = lambda system, customer, kind, amount, day: [
        F.lit(system).alias("system"), F.col(customer).cast("string").alias("source_id"), F.lit(kind).alias("kind"),
        F.col(amount).alias("amount"), F.to_date(day).alias("day"),
    ]
    owed = ledger_invoices.where(is_live() & (F.col("type") == "ACCREC") & (F.col("status") == "AUTHORISED"))
    rows = (
        erp_sale.where(is_live()).select(*entry("erp", "customer_id", "erp_sales", "order_total", "order_date"))
        .unionByName(stg_shop_orders(shop_orders).where("is_cancelled = 0").select(*entry("shop", "customer_id", "shop_orders", "total_price", "created_at")))
        .unionByName(unlinked_invoices(erp_sale, shop_orders, ledger_invoices).select(*entry("ledger", "contact_id", "other_invoices", "total", "date")))
        .unionByName(owed.withColumn("open", F.col("total") - F.col("amount_paid")).select(*entry("ledger", "contact_id", "owed", "open", "date")))
    )
    kinds = ["erp_sales", "shop_orders", "other_invoices"]
    bought = F.col("kind") != "owed"
    per_source = rows.groupBy("system", "source_id").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in kinds],
        F.sum(F.when(bought, F.col("amount"))).alias("lifetime_value"),
        F.min(F.when(bought, F.col("day"))).alias("first_purchase"),
        F.max(F.when(bought, F.col("day"))).alias("last_purchase"),
        F.sum(F.when(~bought, F.col("amount"))).alias("open_balance"),
    )
    source = lambda system, c: F.struct(F.lit(system).alias("system"), c.cast("string").alias("source_id"))
    members = crosswalk.select("master_id", F.inline(F.concat(
        F.when(F.col("erp_id").isNotNull(), F.array(source("erp", F.col("erp_id")))).otherwise(F.array()),
        F.transform("shop_ids", lambda c: source("shop", c)),
        F.transform("ledger_ids", lambda c: source("ledger", c)),
    )))
    zero = lambda c, kind: F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c)
    return members.join(per_source, ["system", "source_id"], "full").groupBy("master_id").agg(
        *[zero(k, "bigint") for k in kinds], zero("lifetime_value", DEC28), F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"), zero("open_balance", DEC28),
    )


# A customer has churned if they buy nothing in so many days.
CHURN_DAYS = 90
# Days between the dates in the past that the model learns from, and the number of those dates.
STEP_DAYS, STEPS = 30, 12
# Weight, in customers, of the overall share of churned customers in the share of a small class.
PRIOR = 10.0


def _history(cut: dt.date) -> Column:
    """What the sales before ``cut`` say about a customer, and whether they buy in the days from it on."""
    before = F.col("day") < date_lit(cut)
    after = (F.col("day") >= date_lit(cut)) & (F.col("day") < date_lit(cut + dt.timedelta(days=CHURN_DAYS)))
    recent = before & (F.col("day") >= date_lit(cut - dt.timedelta(days=365)))
    return F.struct(
        F.datediff(date_lit(cut), F.max(F.when(before, F.col("day")))).alias("idle"),
        F.count_if(recent).alias("days_bought"),
        (F.count_if(after) == 0).cast("double").alias("churned"),
    )


def _scores(histories: DataFrame, cut: str, learned: list[str]) -> DataFrame:
    """Churn probability of every customer at ``cut``, from customers alike at the earlier dates ``learned``.

    Customers are alike if they were idle about as long and bought on about as many days of the year before; each
    class is twice as wide as the one before, so there are few of them at any size of the data.
    """
    size = lambda c: F.floor(F.log2(c + F.lit(1.0)))
    classes = lambda h: [size(h["idle"]).alias("idle_class"), size(h["days_bought"]).alias("bought_class")]
    past = histories.select(F.explode(F.array(*learned)).alias("h")).where("h.idle is not null")
    shares = past.groupBy(*classes(F.col("h"))).agg(F.sum("h.churned").alias("churned"), F.count(F.lit(1)).alias("n"))
    overall = shares.agg(F.coalesce(F.sum("churned") / F.sum("n"), F.lit(0.5)).alias("overall"))
    now = histories.where(F.col(cut)["idle"].isNotNull()).select("customer_id", F.col(cut).alias("now"), *classes(F.col(cut)))
    n = F.coalesce("n", F.lit(0))
    probability = (F.coalesce("churned", F.lit(0.0)) + F.col("overall") * PRIOR) / (n + PRIOR)
    return now.join(shares, ["idle_class", "bought_class"], "left").crossJoin(overall).select(
        "customer_id", F.col("now.idle").alias("idle"), F.col("now.churned").alias("outcome"), probability.alias("probability")
    )


def customer_churn_scores(erp_sale: DataFrame, as_of: dt.date = DEFAULT_AS_OF.date()) -> DataFrame:
    """Probability that each ERP customer buys nothing in the 90 days from ``as_of`` on, learned from earlier sales.

    The errors come from the same method at a date 90 days earlier, shown only the sales before it, and from giving
    everyone the share of customers that had churned 90 days before that date.
    """
    back = lambda days: as_of - dt.timedelta(days=days)
    # a date can be learned from once its outcome is known
    steps = {f"at_{d}": back(d) for d in sorted({0, *[CHURN_DAYS * k + STEP_DAYS * i for k in (1, 2) for i in range(STEPS)]})}
    sales = clean_sales_fact(erp_sale).where("customer_id is not null").select("customer_id", F.to_date("order_date").alias("day"))
    days = sales.where(F.col("day") < date_lit(as_of)).distinct()
    histories = stored(days.groupBy("customer_id").agg(*[_history(day).alias(name) for name, day in steps.items()]), "churn_histories")
    learned = lambda k: [f"at_{CHURN_DAYS * k + STEP_DAYS * i}" for i in range(STEPS)]
    scores = _scores(histories, "at_0", learned(1))
    test = _scores(histories, f"at_{CHURN_DAYS}", learned(2))
    earlier = F.col(f"at_{2 * CHURN_DAYS}")
    share = histories.agg(F.avg(F.when(earlier["idle"].isNotNull(), earlier["churned"])).alias("share"))
    errors = test.crossJoin(share).agg(
        F.avg(F.pow(F.col("probability") - F.col("outcome"), 2)).alias("backtest_error"),
        F.avg(F.pow(F.col("share") - F.col("outcome"), 2)).alias("baseline_error"),
    )
    return scores.crossJoin(errors).select(
        "customer_id", F.col("idle").alias("days_since_last_order"), F.col("probability").alias("churn_probability"),
        "backtest_error", "baseline_error",
    )
