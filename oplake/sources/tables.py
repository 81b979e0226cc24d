"""Declared schemas of the extracted tables and typed readers.

Every reader applies the declared schema instead of inferring one, so a file
that drifts from it fails at read time rather than producing wrong types.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SALES_IMAGE = "struct<sales_id:bigint,good_id:bigint,sales_time:timestamp,sales_qty:int>"
GOODS_IMAGE = "struct<goods_id:bigint,good_name:string,good_price:decimal(12,2)>"


def _change_log(image: str) -> str:
    return ("source string, op string, txn_id bigint, version bigint, seq bigint, ts timestamp, "
            f"before {image}, after {image}")


SCHEMAS: dict[str, str] = {
    "airports": "airport_code string, airport_name string, city string, timezone string",
    "flights": ("flight_id bigint, flight_no string, scheduled_departure timestamp, "
                "scheduled_arrival timestamp, departure_airport string, arrival_airport string, "
                "status string, aircraft_code string, actual_departure timestamp, "
                "actual_arrival timestamp"),
    "ticket_flights": "ticket_no string, flight_id bigint, fare_conditions string, amount decimal(10,2)",
    "goods": "goods_id bigint, good_name string, good_price decimal(12,2)",
    "goods_changes": _change_log(GOODS_IMAGE),
    "sales_changes": _change_log(SALES_IMAGE),
    "accounts": "acc_no bigint, branch_id int, amount decimal(18,2)",
    "transfers": ("txn_id bigint, from_acc bigint, to_acc bigint, amount decimal(18,2), status string, "
                  "ts timestamp, latency_ms double, server string, client_id int"),
    "bench_lines": "file_name string, line_no int, file_mtime timestamp, line string",
    "server_log": "server string, file_name string, line_no int, line string",
    "lock_snapshots": ("server string, snap_ts timestamp, pid int, locktype string, relation string, "
                       "transactionid bigint, tuple int, mode string, granted boolean, "
                       "backend_type string, wait_event_type string, wait_event string"),
    "counter_snapshots": ("server string, snap_ts timestamp, checkpoints_timed bigint, "
                          "checkpoints_req bigint, checkpoint_write_time double, "
                          "checkpoint_sync_time double, buffers_checkpoint bigint, buffers_clean bigint, "
                          "maxwritten_clean bigint, buffers_backend bigint, buffers_backend_fsync bigint, "
                          "buffers_alloc bigint, stats_reset timestamp, lsn string"),
}

TABLES = tuple(SCHEMAS)


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a data-set folder with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one table as a file stream: new files named like the table arrive in ``base``.

    A table stored as a folder of part files streams from that folder; a single
    file ``<name>.parquet`` streams through a file-name filter on ``base``.
    Which of the two it is comes from Spark's own listing of the path.
    """
    reader = spark.readStream.schema(schema_of(name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(base, name)
    files = spark.read.schema(schema_of(name)).parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    if not single_file:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
