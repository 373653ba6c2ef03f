"""The warehouse flow from staged feeds to an activity fact, delivery by delivery.

Each delivery of account updates and transactions goes through the same steps:

1. both staging tables are emptied and filled with the delivery;
2. both are checked, the report is stored, and a blocking finding stops the delivery here;
3. the members it touches get their dimension versions anew, also where updates are late;
4. failing transactions go to a quarantine, the others to the transaction log;
5. the fact is rebuilt for the dates that new transactions or changed versions affect.

What is kept between deliveries can be derived from the two logs, which hold one partition per
delivery. A delivery that broke off, or is sent again, therefore simply runs again.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import DataValidationError
from tallyhouse.functions import normalize_key
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.quality import blocking_findings, staging_checks
from tallyhouse.operators.scd import point_in_time_lookup, scd2_versions
from tallyhouse.operators.transform import ROW_CHECKS
from tallyhouse.plans.accounts import DIM_COLUMNS, FEED_COLUMNS, TRACKED, counted_updates
from tallyhouse.plans.chain_transfers import clean_chain_tx
from tallyhouse.session import new_work_dir
from tallyhouse.sources.tables import read_table

UPDATE_ORDER = ("ingested_at", *TRACKED, "display_label", "source_system")
LOG_COLUMNS = "tax_hash string, id string, sender string, confirmed_at timestamp, amount decimal(38,18), " \
              "source_updated_at timestamp, source_created_at timestamp"
DIM_SCHEMA = "account_key long, address string, version_no int, valid_from timestamp, valid_to timestamp, is_current boolean, " \
             "category string, risk_tier int, country_code string, kyc_status string, display_label string"
FACT_SCHEMA = "sender string, version_no int, account_key long, tx long, amount decimal(38,18), activity_date date"
FACT_COLUMNS = ("activity_date", "sender", "version_no", "account_key", "tx", "amount")


def prepared_transactions(transactions: DataFrame) -> DataFrame:
    """Cleaned transactions as deliveries take them, with the first check that each row fails, if any.

    Prepare a whole feed once and filter its deliveries from the result: the filter still reaches the scan.
    """
    return clean_chain_tx(transactions, ROW_CHECKS).select(
        "id", "tax_hash", normalize_key("sender_address").alias("sender"), "confirmed_at", F.col("ethereum_amount").alias("amount"),
        "source_updated_at", "source_created_at", "failed_step", "failed_column", "failed_value")


class StarSchema:
    """The stored tables of the flow below ``folder``, which must be shared and durable."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._dimension: str | None = None  # its folder, once known

    def _read(self, table: str, schema: str) -> DataFrame:
        """A stored table, or an empty one if nothing has been written yet."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _replace(self, rows: DataFrame, table: str, partition: str | None = None) -> None:
        """Replace a whole table, or only those of its partitions that ``rows`` has."""
        writer = rows.write.mode("overwrite")
        if partition:
            writer = writer.partitionBy(partition).option("partitionOverwriteMode", "dynamic")
        writer.parquet(f"{self.folder}/{table}")

    def _stored(self, rows: DataFrame, label: str) -> DataFrame:
        """``rows`` written once, for steps that read them several times."""
        path = new_work_dir(self.spark, label)
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def dimension(self) -> DataFrame:
        """The account dimension of the last delivery: one row per version, with its ``account_key``."""
        if self._dimension is None:
            last = self._read("dimension_versions", "number int, path string").orderBy(F.desc("number")).first()
            self._dimension = last["path"] if last else ""
        if self._dimension:
            return self.spark.read.schema(DIM_SCHEMA).parquet(self._dimension)
        return self.spark.createDataFrame([], DIM_SCHEMA)

    def fact(self) -> DataFrame:
        """Transactions and amount per activity date, sender and account version."""
        # Every date has a row without transactions, by which a date that lost all of them is replaced too.
        return self._read("fact", FACT_SCHEMA).where("tx > 0").select(*FACT_COLUMNS)

    def checks(self) -> DataFrame:
        """What the checks of each delivery found."""
        return self._read("checks", "table_name string, check_name string, violations long, blocks boolean, delivery date")

    def quarantine(self) -> DataFrame:
        """Transactions left out of the fact, with the first check that each failed."""
        return self._read("quarantine", "id string, tax_hash string, check string, column string, value string, delivery date")

    def _accounts(self) -> DataFrame:
        kinds = {"risk_tier": "int", "updated_at": "timestamp", "ingested_at": "timestamp"}
        return self._read("account_log", ", ".join(f"{c} {kinds.get(c, 'string')}" for c in FEED_COLUMNS) + ", delivery date")

    def deliver(self, delivery: date, accounts: DataFrame, transactions: DataFrame) -> None:
        """Take one delivery through all steps. Raises, and changes neither dimension nor fact, if keys are missing.

        ``transactions`` are rows of ``prepared_transactions``.
        """
        self._replace(accounts.select(*FEED_COLUMNS), "staging_accounts")
        self._replace(transactions, "staging_transactions")
        accounts = self.spark.read.parquet(f"{self.folder}/staging_accounts")
        staged = self.spark.read.parquet(f"{self.folder}/staging_transactions")
        passed = staged.where("failed_step IS NULL")
        report = staging_checks(accounts, "accounts", ["address", "updated_at"], "ingested_at") \
            .unionByName(staging_checks(passed, "transactions", ["tax_hash"], "source_created_at"))
        found = report.collect()  # six rows
        day = F.lit(delivery).alias("delivery")
        self._replace(self.spark.createDataFrame(found, report.schema).coalesce(1).select("*", day), "checks", "delivery")
        if blocked := blocking_findings(found):
            raise DataValidationError(f"delivery {delivery} stopped: {', '.join(blocked)}")

        path = self._build_dimension(delivery, accounts)
        self._replace(staged.where("failed_step IS NOT NULL").select(
            "id", "tax_hash", F.col("failed_step").alias("check"), F.col("failed_column").alias("column"),
            F.col("failed_value").alias("value"), day).distinct(), "quarantine", "delivery")
        columns = [c.split()[0] for c in LOG_COLUMNS.split(", ")]
        self._replace(self._latest(passed.select(*columns)).select("*", day), "transaction_log", "delivery")
        self._load_fact(delivery, self.spark.read.schema(DIM_SCHEMA).parquet(path))
        # Only now does the new dimension count: a delivery that broke off before finds the same changes again.
        number = (self._read("dimension_versions", "number int, path string").agg(F.max("number")).first()[0] or 0) + 1
        self.spark.createDataFrame([(number, path)], "number int, path string").coalesce(1) \
            .write.mode("append").parquet(f"{self.folder}/dimension_versions")
        self._dimension = path

    @staticmethod
    def _latest(transactions: DataFrame) -> DataFrame:
        order = ["source_updated_at", "source_created_at", F.col("id").cast("decimal(38,0)"), "id"]
        return latest_per_key(transactions, ["tax_hash"], order)

    def _build_dimension(self, delivery: date, staged: DataFrame) -> str:
        """Write the dimension with the staged updates to a new folder."""
        self._replace(counted_updates(staged).withColumn("delivery", F.lit(delivery)), "account_log", "delivery")
        before = self.dimension()
        members = staged.select(normalize_key("address").alias("address")).distinct()
        log = self._accounts().drop("delivery").join(members, "address", "left_semi")
        updates = self._stored(latest_per_key(log, ["address", "updated_at"], UPDATE_ORDER), "member-updates")
        rebuilt = scd2_versions(updates, "address", "updated_at", TRACKED, type1=("display_label",)).select(*DIM_COLUMNS)
        # A version that starts when it did before keeps its key; others get keys above all existing ones.
        known = before.select("address", "valid_from", "account_key")
        last = before.agg(F.max("account_key")).first()[0] or 0
        keyed = rebuilt.join(known, ["address", "valid_from"], "left").select(
            F.coalesce("account_key", F.monotonically_increasing_id() + last + 1).alias("account_key"), *DIM_COLUMNS)
        path = new_work_dir(self.spark, "dimension")
        before.join(members, "address", "left_anti").unionByName(keyed).write.parquet(path)
        return path

    def _load_fact(self, delivery: date, versions: DataFrame) -> None:
        """Rebuild the dates that hold this delivery's transactions, in any version, or transactions of changed members."""
        same = ["address", "valid_from", "version_no", "account_key"]
        sides = self.dimension().select(*same, F.lit(1).alias("side")).unionByName(versions.select(*same, F.lit(2).alias("side")))
        since = sides.groupBy(*same).agg(F.sum("side").alias("sides")).where("sides < 3") \
            .groupBy(F.col("address").alias("sender")).agg(F.min("valid_from").alias("since"))

        log = self._read("transaction_log", f"{LOG_COLUMNS}, delivery date").withColumn("activity_date", F.to_date("confirmed_at"))
        sent = log.where(F.col("delivery") == F.lit(delivery)).select("tax_hash").distinct()
        moved = log.join(since, "sender").where("confirmed_at >= since")
        found = log.join(sent, "tax_hash", "left_semi").select("activity_date").unionByName(moved.select("activity_date")).distinct()
        dates = self._stored(found, "affected-dates").withColumnRenamed("activity_date", "affected")
        affected = F.col("activity_date").eqNullSafe(F.col("affected"))

        # The latest version of a transaction may have left an affected date for another one.
        hashes = log.join(F.broadcast(dates), affected, "left_semi").select("tax_hash").distinct()  # one row per calendar day
        counted = self._latest(log.join(hashes, "tax_hash", "left_semi")).join(F.broadcast(dates), affected, "left_semi")
        counted = self._stored(counted.select("activity_date", "sender", "confirmed_at", "amount"), "counted-transactions")
        rows = point_in_time_lookup(counted, "sender", "confirmed_at",
                                    versions.withColumnRenamed("address", "member"), "member", ["version_no", "account_key"])
        fact = rows.groupBy("activity_date", "sender", "version_no", "account_key").agg(
            F.count("*").alias("tx"), F.sum(F.coalesce("amount", F.lit(0))).cast("decimal(38,18)").alias("amount"))
        columns = [c.split()[0] for c in FACT_SCHEMA.split(", ")]
        nothing = dates.select(F.lit(None).cast("string").alias("sender"), F.lit(None).cast("int").alias("version_no"),
                               F.lit(None).cast("long").alias("account_key"), F.lit(0).cast("long").alias("tx"),
                               F.lit(0).cast("decimal(38,18)").alias("amount"), F.col("affected").alias("activity_date"))
        self._replace(fact.select(*columns).unionByName(nothing).hint("rebalance", "activity_date"), "fact", "activity_date")


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account dimension and activity fact loaded month by month from both feeds; returns the final fact."""
    accounts = read_table(spark, data_dir, "account_updates")
    transactions = prepared_transactions(read_table(spark, data_dir, "chain_tx"))
    month = lambda column: F.trunc(column, "month").cast("date")
    months = accounts.select(month("ingested_at").alias("m")).unionByName(transactions.select(month("source_created_at").alias("m")))
    star = StarSchema(spark, new_work_dir(spark, "star-schema"))
    for row in months.where("m IS NOT NULL").distinct().orderBy("m").collect():  # one row per month
        in_month = lambda column: (F.col(column) >= F.lit(row.m)) & (F.col(column) < F.add_months(F.lit(row.m), 1))
        star.deliver(row.m, accounts.where(in_month("ingested_at")), transactions.where(in_month("source_created_at")))
    return star.fact()
