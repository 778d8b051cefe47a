"""Landing tables kept as Parquet, one folder or file per table under a tables folder."""

from pyspark.sql import DataFrame, SparkSession

from paylens import schema
from paylens.session import scratch_folder


def _table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any file system that Spark knows."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def stored_by_column(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` computed once, written to shared storage as Parquet and read back.

    Whoever reads the result loads only the columns and row groups it needs,
    and a lost executor loses none of it.
    """
    path = scratch_folder(rows.sparkSession, purpose)
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed landing table of card payments."""
    return spark.read.schema(schema.PAYMENTS).parquet(_table_path(tables_dir, "payments"))


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of exported CSV files as (line_id, file_name, line_no, line)."""
    return spark.read.schema(schema.LINES).parquet(_table_path(tables_dir, "txn_lines"))


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A captured copy of the payments topic, with Kafka's source columns."""
    return spark.read.schema(schema.MESSAGES).parquet(_table_path(tables_dir, "txn_messages"))


def messages_path(tables_dir: str) -> str:
    """Where the captured topic lives, for reading it as a file stream."""
    return _table_path(tables_dir, "txn_messages")


def lines_path(tables_dir: str) -> str:
    """Where the lines of export files live, for reading them as a file stream."""
    return _table_path(tables_dir, "txn_lines")
