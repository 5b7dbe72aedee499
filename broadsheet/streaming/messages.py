"""Stream change messages to downstream loaders, either enriched or with sequential IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.changes.feed import IS_VALID
from broadsheet.functions.numbers import BATCH_COUNT, CHUNK_SIZE
from broadsheet.operators.joins import JoinGrid, skew_join
from broadsheet.operators.numbering import assign_batches, dense_id
from broadsheet.operators.skew import find_hot_keys
from broadsheet.plans.layout import DOCUMENT_ID
from broadsheet.plans.wide import CLIENT
from broadsheet.sources import files
from broadsheet.sources.increments import IncrementLog, consume_stream
from broadsheet.sources.reader import Sources
from broadsheet.sources.snapshots import QUARANTINE, Draft, Version

# The part of each increment that stores its new messages as received. Materializing them first means the
# streaming deduplication runs only once, and downstream steps can be planned with a known input size.
RECEIVED = "received"


def account_messages(changes: DataFrame, sources: Sources) -> DataFrame:
    """Return one row per change and client account, enriched with the client and stock names.

    The static tables are first filtered to the affected clients, which keeps the shuffle small for small increments.
    """
    affected_clients = changes.select(CLIENT).distinct()
    client_names = (
        sources["client_info"]
        .join(affected_clients, CLIENT, "semi")
        .selectExpr("client_id", "client_name")
    )
    account_hot_keys = find_hot_keys(sources["client_account"], CLIENT)
    account_grid = JoinGrid(CLIENT, account_hot_keys)
    accounts = account_grid.join(
        account_grid.join(sources["client_account"], affected_clients, "semi"),
        client_names,
        "left",
    )
    stocks = (
        sources["stock"]
        .groupBy("stock_code")
        .agg(F.expr("min(stock_name) AS product_name"))
    )
    change_grid = JoinGrid(CLIENT, find_hot_keys(changes, CLIENT), account_hot_keys)
    return change_grid.join(
        skew_join(changes, stocks, ["stock_code"], "left"), accounts
    ).selectExpr(
        "change_id",
        "fund_account",
        "client_id",
        "branch_no AS client_org_id",
        "client_name",
        "stock_code AS product_code",
        "product_name",
        "operate_type",
        "quantity",
        "changed_at",
    )


def forward_changes(
    feed: DataFrame, sources: Sources, location: str, every: str | None = None
) -> IncrementLog:
    """Append ``account_messages`` for each new valid change, and route invalid changes to the ``QUARANTINE`` part."""
    sources.open("client_account", "client_info", "stock")
    log = IncrementLog(sources.spark, location)

    def write_increment(increment: DataFrame, draft: Draft) -> None:
        draft.write_split(increment, IS_VALID, RECEIVED, rest=QUARANTINE)
        draft.write(account_messages(draft.read(RECEIVED), sources))

    consume_stream(
        feed.dropDuplicates(["change_id"]), log, write_increment, every=every
    )
    return log


class NumberedMessages:
    """Assigns gap-free IDs to messages and delivers them to ``<location>/batches/batch_id=<b>/increment=<n>``.

    Each increment continues from the last ID recorded by the previous one and is persisted before delivery
    starts. After a restart, the same persisted rows are delivered; IDs are never reassigned.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        chunk_size: int = CHUNK_SIZE,
        batch_count: int = BATCH_COUNT,
    ):
        self.spark = spark
        self.batches_folder = f"{location}/batches"
        self._log = IncrementLog(spark, location)
        self._chunk_size = chunk_size
        self._batch_count = batch_count

    def catch_up(self, feed: DataFrame, every: str | None = None) -> None:
        """Assign IDs to the unprocessed messages in the ``feed`` stream and deliver them."""
        messages = feed.selectExpr(
            "change_id", "client_id", "stock_code", "operate_type"
        )
        consume_stream(
            messages.dropDuplicates(["change_id"]),
            self._log,
            self._number,
            after=self._deliver,
            every=every,
        )

    def read(self) -> DataFrame:
        """Return all delivered messages."""
        schema = self._log.newest().schema()
        return (
            self.spark.read.schema(schema)
            .parquet(self.batches_folder)
            .selectExpr(*schema.names)
        )

    def _number(self, increment: DataFrame, draft: Draft) -> None:
        previous = self._log.increment(draft.number - 1)
        last_id = previous.notes["last_id"] if previous else 0
        draft.write(increment, RECEIVED)
        received = draft.read(RECEIVED)
        numbered = dense_id(received, ["change_id"], "_new_no").selectExpr(
            *received.columns, f"_new_no + {last_id} AS {DOCUMENT_ID}"
        )
        batched = assign_batches(
            numbered, DOCUMENT_ID, self._chunk_size, self._batch_count
        )
        draft.write(batched, partition_by=["batch_id"])
        draft.notes["last_id"] = last_id + received.count()

    def _deliver(self, increment: Version) -> None:
        files.make_folder(self.spark, self.batches_folder)
        for partition_dir in files.find(self.spark, increment.folder(), "batch_id=*"):
            target_path = (
                f"{self.batches_folder}/{partition_dir}/increment={increment.number}"
            )
            files.move(self.spark, f"{increment.folder()}/{partition_dir}", target_path)
