"""Match transfers between known accounts.

A transfer has two legs: a debit, and a credit with the same amount and 12-digit reference number in
another account, booked the same day or the next. Placeholder references can cause heavy key skew,
so only the operator that returns the pairs generates them. The others work from aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from ledgerloom.functions.dates import year_month
from ledgerloom.functions.money import total
from ledgerloom.operators.cleaning import deduplicate_transactions
from ledgerloom.operators.frames import union_by_name
from ledgerloom.operators.graph import connected_components
from ledgerloom.operators.lookups import Lookup, lookup
from ledgerloom.operators.spending import summary
from ledgerloom.session import materialize

_PAYMENT_KEY = ["ref_no", "size", "paid_on"]
_PAIRS_PER_CELL = 10_000


def is_transfer_leg() -> Column:
    """True for a cleaned row that could be one leg of a transfer between accounts."""
    return (col("amount") != 0) & col("ref_no").rlike(r"^[0-9]{12}\z")


def pair_across_accounts(
    debits: DataFrame, credits: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join debits (``from_account_id``) and credits (``to_account_id``) of different accounts.

    Debits are joined to the distinct receiving accounts first, then to their credits. This avoids
    generating and discarding same-account pairs when one account has many legs under one key.

    Skewed keys are salted on both sides, forming a grid whose cells are spread across tasks. Spark's
    own skew handling would miss them, as it measures the join inputs, which are small. Both sides
    are scanned more than once.
    """
    join_keys = list(join_keys)
    salt_grids = Lookup(
        _compute_salt_grids(debits, credits, join_keys), crowded=count("*")
    )
    num_partitions = int(debits.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def skew_aware_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if salt_grids.measured["crowded"]:
            # An explicit partition count stops AQE from coalescing the salted partitions.
            left = left.repartition(num_partitions, *on)
            right = right.repartition(num_partitions, *on)
        return left.join(right, on)

    if salt_grids.measured["crowded"]:
        debits = _salt_legs(
            debits, salt_grids.joinable, join_keys, own="_row", across="_column"
        )
        credits = _salt_legs(
            credits, salt_grids.joinable, join_keys, own="_column", across="_row"
        )
        join_keys += ["_row", "_column"]
    candidates = skew_aware_join(
        debits, credits.select(*join_keys, "to_account_id").distinct(), join_keys
    )
    candidates = candidates.filter(col("from_account_id") != col("to_account_id"))
    return skew_aware_join(candidates, credits, [*join_keys, "to_account_id"]).drop(
        "_row", "_column"
    )


def match_transfers(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return all matching debit-credit pairs; ``own_transfer`` flags those with the same holder."""
    account_holders = accounts.select("account_id", "holder_id")
    legs = materialize(
        _deduplicate_legs(transactions).join(account_holders, "account_id", "left")
    )
    debits = legs.filter("is_debit").withColumnsRenamed(
        {
            "line_id": "debit_line_id",
            "account_id": "from_account_id",
            "holder_id": "payer",
        }
    )
    credits = legs.filter(~col("is_debit")).withColumnsRenamed(
        {
            "line_id": "credit_line_id",
            "account_id": "to_account_id",
            "holder_id": "payee",
        }
    )
    return pair_across_accounts(debits, credits, _PAYMENT_KEY).select(
        "debit_line_id",
        "credit_line_id",
        "from_account_id",
        "to_account_id",
        col("paid_on").alias("date"),
        col("size").alias("amount"),
        coalesce(col("payer") == col("payee"), lit(False)).alias("own_transfer"),
    )


def holder_summary(deduplicated: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute summary metrics across each holder's accounts, excluding transfers between them."""
    account_holders = accounts.filter(isnotnull("holder_id")).select(
        "account_id", "holder_id"
    )
    transactions = materialize(
        deduplicated.select("account_id", "date", "ref_no", "amount").join(
            account_holders, "account_id"
        )
    )
    flagged = with_own_transfers(transactions)
    is_own_transfer = col("is_own_transfer")
    own_transfer_counts = flagged.filter(is_own_transfer).groupBy("holder_id").count()
    holders = (
        account_holders.groupBy("holder_id")
        .agg(count("*").alias("account_count"))
        .join(
            own_transfer_counts.toDF("holder_id", "own_transfer_rows"),
            "holder_id",
            "left",
        )
        .fillna(0, "own_transfer_rows")
    )
    external_transactions = flagged.filter(~is_own_transfer).withColumn(
        "month", year_month(col("date"))
    )
    return summary(external_transactions, ["holder_id"], including=holders)


def with_own_transfers(transactions: DataFrame) -> DataFrame:
    """Add ``is_own_transfer`` to deduplicated transactions with a ``holder_id`` (scanned twice)."""
    # A leg has a counterpart in another account iff the min or max account ID differs from its own.
    account_id = col("account_id")
    is_own_transfer = coalesce(
        (col("lowest") != account_id) | (col("highest") != account_id), lit(False)
    )
    counterparts = lookup(
        _find_counterpart_accounts(transactions.filter(isnotnull("holder_id")))
    )
    return (
        transactions.join(
            counterparts, ["holder_id", "ref_no", "amount", "date"], "left"
        )
        .withColumn("is_own_transfer", is_own_transfer)
        .drop("lowest", "highest")
    )


def transfer_groups(transactions: DataFrame) -> DataFrame:
    """Find connected components of accounts linked by transfers, with the volume of each.

    If a payment key has any pair, its pairs connect all its accounts. Linking each account to the
    minimum account ID yields the same components, and the pair count is derived from leg counts.
    """
    is_debit = col("is_debit")
    leg_counts = materialize(
        _deduplicate_legs(transactions)
        .groupBy(*_PAYMENT_KEY, "account_id")
        .agg(count_if(is_debit).alias("debits"), count_if(~is_debit).alias("credits"))
    )
    debit_count, credit_count = (
        col(name).cast("decimal(14, 0)") for name in ("debits", "credits")
    )
    pair_count = F.sum(debit_count) * F.sum("credits") - F.sum(
        debit_count * credit_count
    )
    payments = Lookup(
        leg_counts.groupBy(*_PAYMENT_KEY)
        .agg(F.min("account_id").alias("hub"), pair_count.alias("pairs"))
        .filter(col("pairs") > 0)
    )

    edges = (
        leg_counts.join(payments.joinable, _PAYMENT_KEY)
        .select("account_id", "hub")
        .toDF("a", "b")
    )
    members = connected_components(edges).toDF("account_id", "component")
    volumes = payments.rows.groupBy(col("hub").alias("account_id")).agg(
        total(col("size") * col("pairs")).alias("volume")
    )
    component_stats = (
        members.join(volumes, "account_id", "left")
        .groupBy("component")
        .agg(
            F.min("account_id").alias("group_id"),
            count("*").alias("group_size"),
            total("volume").alias("group_volume"),
        )
    )
    return members.join(lookup(component_stats), "component").drop("component")


def _compute_salt_grids(
    debits: DataFrame, credits: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Compute salt bucket counts per skewed key: ``_rows`` for debits, ``_columns`` for credits."""
    legs = union_by_name(
        [
            debits.select(
                *join_keys,
                col("from_account_id").alias("account"),
                lit(1.0).alias("paid"),
            ),
            credits.select(
                *join_keys, col("to_account_id").alias("account"), lit(1.0).alias("got")
            ),
        ]
    ).fillna(0, ["paid", "got"])
    debit_count = col("paid")
    credit_count = col("got")
    cell_count = col("cells")
    pair_count = F.sum(debit_count) * F.sum(credit_count) - F.sum(
        debit_count * credit_count
    )
    count_aggregates = F.sum(debit_count).alias("paid"), F.sum(credit_count).alias(
        "got"
    )
    grid_rows = ceil(least(sqrt(cell_count * debit_count / credit_count), cell_count))
    return (
        legs.groupBy(*join_keys, "account")
        .agg(*count_aggregates)
        .groupBy(*join_keys)
        .agg((pair_count / _PAIRS_PER_CELL).alias("cells"), *count_aggregates)
        .filter(cell_count > 1)
        .select(
            *join_keys,
            grid_rows.alias("_rows"),
            ceil(cell_count / grid_rows).alias("_columns"),
        )
    )


def _salt_legs(
    legs: DataFrame, salt_grids: DataFrame, join_keys: list[str], own: str, across: str
) -> DataFrame:
    """Hash each leg to one ``own`` salt bucket and replicate it to every ``across`` bucket."""

    def bucket_count(salt_column: str) -> Column:
        return coalesce(f"{salt_column}s", lit(1))

    return (
        legs.join(salt_grids, join_keys, "left")
        .withColumn(own, pmod(xxhash64(*legs.columns), bucket_count(own)))
        .withColumn(across, explode(sequence(lit(0), bucket_count(across) - 1)))
        .drop("_rows", "_columns")
    )


def _deduplicate_legs(transactions: DataFrame) -> DataFrame:
    legs = _with_payment_key(
        deduplicate_transactions(transactions.filter(is_transfer_leg()))
    )
    return legs.select("line_id", "account_id", "is_debit", *_PAYMENT_KEY)


def _with_payment_key(legs: DataFrame) -> DataFrame:
    """Add the payment key columns, exploding each credit into its two possible payment dates."""
    is_debit = col("amount") < 0
    payment_dates = when(is_debit, array("date")).otherwise(
        array("date", date_sub("date", 1))
    )
    return legs.withColumns(
        {
            "is_debit": is_debit,
            "size": F.abs("amount"),
            "paid_on": explode(payment_dates),
        }
    )


def _find_counterpart_accounts(transactions: DataFrame) -> DataFrame:
    """For each leg, find the min and max ID of the holder's accounts with a counterpart leg."""

    def account_id_range(condition: Column) -> Column:
        account_id = when(condition, col("account_id"))
        return struct(
            F.min(account_id).alias("lowest"), F.max(account_id).alias("highest")
        )

    def leg_struct(amount: Column, day_offset: int, counterpart_column: str) -> Column:
        date = date_add("paid_on", day_offset)
        return struct(
            amount.alias("amount"),
            date.alias("date"),
            col(counterpart_column).alias("among"),
        )

    is_debit = col("is_debit")
    abs_amount = col("size")
    legs = array(
        leg_struct(-abs_amount, 0, "payees"),
        leg_struct(abs_amount, 0, "payers"),
        leg_struct(abs_amount, 1, "payers"),
    )
    return (
        _with_payment_key(transactions.filter(is_transfer_leg()))
        .groupBy("holder_id", *_PAYMENT_KEY)
        .agg(
            account_id_range(is_debit).alias("payers"),
            account_id_range(~is_debit).alias("payees"),
        )
        .filter(isnotnull("payers.lowest") & isnotnull("payees.lowest"))
        .select("holder_id", "ref_no", inline(legs))
        .groupBy("holder_id", "ref_no", "amount", "date")
        .agg(
            F.min("among.lowest").alias("lowest"),
            F.max("among.highest").alias("highest"),
        )
    )
